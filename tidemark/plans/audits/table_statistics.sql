-- Exact statistics of each column.
WITH measured (column_name, filled_rows, distinct_count, min_value, max_value) AS (
    SELECT 'txn_id', count(txn_id), count(DISTINCT txn_id),
        min(txn_id)::VARCHAR, max(txn_id)::VARCHAR FROM lake_txns
    UNION ALL
    SELECT 'customer_id', count(customer_id), count(DISTINCT customer_id),
        min(customer_id)::VARCHAR, max(customer_id)::VARCHAR FROM lake_txns
    UNION ALL
    SELECT 'merchant', count(merchant), count(DISTINCT merchant),
        min(merchant)::VARCHAR, max(merchant)::VARCHAR FROM lake_txns
    UNION ALL
    SELECT 'category', count(category), count(DISTINCT category),
        min(category)::VARCHAR, max(category)::VARCHAR FROM lake_txns
    UNION ALL
    SELECT 'amount_usd', count(amount_usd), count(DISTINCT amount_usd),
        min(amount_usd)::VARCHAR, max(amount_usd)::VARCHAR FROM lake_txns
    UNION ALL
    SELECT 'currency', count(currency), count(DISTINCT currency),
        min(currency)::VARCHAR, max(currency)::VARCHAR FROM lake_txns
    UNION ALL
    SELECT 'country', count(country), count(DISTINCT country),
        min(country)::VARCHAR, max(country)::VARCHAR FROM lake_txns
    UNION ALL
    SELECT 'txn_ts', count(txn_ts), count(DISTINCT txn_ts),
        strftime(min(txn_ts) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'),
        strftime(max(txn_ts) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') FROM lake_txns
    UNION ALL
    SELECT 'status', count(status), count(DISTINCT status),
        min(status)::VARCHAR, max(status)::VARCHAR FROM lake_txns
)
SELECT
    column_name,
    (SELECT count(*) FROM lake_txns) AS row_count,
    (SELECT count(*) FROM lake_txns) - filled_rows AS null_count,
    distinct_count, min_value, max_value
FROM measured
