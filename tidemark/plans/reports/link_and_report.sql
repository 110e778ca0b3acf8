-- The four reports, stacked.
SELECT 'row_count' AS report, NULL AS label, NULL AS country, count(*) AS txns, NULL AS total_usd
FROM lake_txns
UNION ALL (
    SELECT 'daily_volume', txn_date::VARCHAR, NULL, count(*), CAST(sum(amount_usd) AS DECIMAL(14, 2))
    FROM (SELECT (txn_ts AT TIME ZONE 'UTC')::DATE AS txn_date, amount_usd FROM lake_txns)
    GROUP BY txn_date
    ORDER BY txn_date DESC NULLS LAST
    LIMIT 14
)
UNION ALL (
    SELECT 'top_merchants', merchant, NULL, count(*), CAST(sum(amount_usd) AS DECIMAL(14, 2)) AS total
    FROM lake_txns
    GROUP BY merchant
    ORDER BY total DESC NULLS LAST, merchant NULLS LAST
    LIMIT 10
)
UNION ALL
SELECT 'customer_ltv', c.name, c.country, count(t.txn_id), CAST(sum(t.amount_usd) AS DECIMAL(14, 2))
FROM lake_txns t JOIN shop_customers c USING (customer_id)
WHERE t.status = 'POSTED'
GROUP BY c.name, c.country
