-- The lake's rows that have no id, or one that the source still has.
SELECT * FROM lake_txns WHERE txn_id IS NULL OR txn_id IN (SELECT txn_id FROM shop_txns)
