-- Volume per merchant in the hour, the day and the thirty days before the lake's last whole minute.
SELECT range_hours, merchant, count(*) AS txns, sum(amount_usd)::DECIMAL(20, 2) AS gross_usd
FROM lake_txns,
     (SELECT time_bucket(INTERVAL 1 MINUTE, max(txn_ts)) AS hi FROM lake_txns),
     (VALUES (1), (24), (720)) AS ranges(range_hours)
WHERE txn_ts >= hi - to_hours(range_hours) AND txn_ts < hi
GROUP BY ALL
