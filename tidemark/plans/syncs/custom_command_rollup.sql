-- Volume per closed hour and category, in one aggregation.
SELECT
    time_bucket(INTERVAL 1 HOUR, txn_ts) AS window_start,
    category,
    count(*) AS txns,
    sum(amount_usd)::DECIMAL(20, 2) AS gross_usd
FROM shop_txns
WHERE txn_ts < (SELECT time_bucket(INTERVAL 1 HOUR, max(committed_at)) FROM shop_txns)
GROUP BY ALL
