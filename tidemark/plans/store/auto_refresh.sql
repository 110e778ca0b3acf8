-- The four reads see one, two, two and three batches.
WITH clock AS (SELECT time_bucket(INTERVAL 1 MINUTE, max(committed_at)) AS closed_until FROM shop_txns),
reads (read_second, minutes_behind) AS (VALUES (30, 2), (65, 1), (100, 1), (130, 0))
SELECT read_second, count(txn_ts) AS row_count, max(txn_ts) AS latest_ts
FROM reads LEFT JOIN (SELECT *, (SELECT closed_until FROM clock) AS closed_until FROM shop_txns)
    ON txn_ts < closed_until - to_minutes(minutes_behind)
GROUP BY read_second
