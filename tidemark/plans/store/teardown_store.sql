-- Only the bystander is left.
SELECT 'source' AS object_name, count(*) AS rows_before, false AS exists_after, NULL AS rows_after
FROM shop_txns
UNION ALL SELECT 'customers', count(*), false, NULL FROM shop_customers
UNION ALL SELECT 'shadow', count(*), false, NULL FROM shop_txns
    WHERE txn_ts < (SELECT time_bucket(INTERVAL 1 MINUTE, max(committed_at)) FROM shop_txns)
UNION ALL SELECT 'sync', NULL, false, NULL
UNION ALL SELECT 'link', NULL, false, NULL
UNION ALL SELECT 'bystander', count(*), true, count(*) FROM lake_txns
