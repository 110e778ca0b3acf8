-- Each side's repeated and null ids, with how many different rows they have.
WITH sides AS (
    SELECT 'source' AS side, txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
    FROM shop_txns
    UNION ALL
    SELECT 'lake', * FROM lake_txns
)
SELECT
    side,
    txn_id,
    count(*) AS row_count,
    count(DISTINCT (customer_id, merchant, category, amount_usd, currency, country, txn_ts, status))
        AS distinct_rows
FROM sides
GROUP BY side, txn_id
HAVING row_count > 1 OR txn_id IS NULL
