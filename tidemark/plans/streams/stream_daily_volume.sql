-- Count and total of every UTC date.
SELECT
    (txn_ts AT TIME ZONE 'UTC')::DATE AS txn_date,
    count(*) AS txns,
    CAST(sum(amount_usd) AS DECIMAL(14, 2)) AS gross_usd
FROM shop_txns
GROUP BY ALL
