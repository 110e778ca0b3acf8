-- The two tables found when linking, and the two found on refresh.
SELECT
    'shop' AS schema_name,
    'customers' AS table_name,
    'customer_id,name,email,signup_date,country' AS column_names,
    count(*) AS row_count,
    true AS listed_at_link
FROM shop_customers
UNION ALL
SELECT 'shop', 'txns', 'txn_id,customer_id,merchant,category,amount_usd,currency,country,txn_ts,status',
    count(*), true
FROM lake_txns
UNION ALL
SELECT 'shop', 'txns_next', 'txn_id,customer_id,merchant,category,amount_usd,currency,country,txn_ts,status',
    0, false
UNION ALL
SELECT 'ops', 'run_log',
    'run_id,sync_name,command,status,range_lo,range_hi,rows_written,started_at,ended_at,message',
    count(*), false
FROM sync_runs
