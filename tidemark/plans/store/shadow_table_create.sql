-- The nine columns, with their filled and null rows over both inputs.
WITH sides AS (
    SELECT 'source' AS side, txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
    FROM shop_txns
    UNION ALL
    SELECT 'lake', * FROM lake_txns
),
described (column_name, column_no, data_type, filled_rows) AS (
    SELECT 'txn_id', 1, 'bigint', count(txn_id) FROM sides
    UNION ALL SELECT 'customer_id', 2, 'bigint', count(customer_id) FROM sides
    UNION ALL SELECT 'merchant', 3, 'string', count(merchant) FROM sides
    UNION ALL SELECT 'category', 4, 'string', count(category) FROM sides
    UNION ALL SELECT 'amount_usd', 5, 'decimal(10,2)', count(amount_usd) FROM sides
    UNION ALL SELECT 'currency', 6, 'string', count(currency) FROM sides
    UNION ALL SELECT 'country', 7, 'string', count(country) FROM sides
    UNION ALL SELECT 'txn_ts', 8, 'timestamp', count(txn_ts) FROM sides
    UNION ALL SELECT 'status', 9, 'string', count(status) FROM sides
)
SELECT
    column_name, column_no, data_type, true AS is_nullable, filled_rows,
    (SELECT count(*) FROM sides) - filled_rows AS null_rows
FROM described
