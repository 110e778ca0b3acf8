-- Count and total of the latest 14 UTC dates that have rows.
SELECT
    (txn_ts AT TIME ZONE 'UTC')::DATE AS txn_date,
    count(*) AS txns,
    CAST(sum(amount_usd) AS DECIMAL(14, 2)) AS gross_usd
FROM lake_txns
GROUP BY ALL
ORDER BY txn_date DESC NULLS LAST
LIMIT 14
