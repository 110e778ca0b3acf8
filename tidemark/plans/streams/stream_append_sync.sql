-- Every input row, once.
SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
FROM shop_txns
