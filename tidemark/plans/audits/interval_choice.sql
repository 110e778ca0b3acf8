-- Every row placed in its window of each length.
WITH placed AS (
    SELECT
        interval_seconds, txn_ts, began_at,
        time_bucket(to_seconds(interval_seconds), txn_ts) + to_seconds(interval_seconds) AS window_end
    FROM (VALUES (60::BIGINT), (300), (3600)) AS intervals (interval_seconds)
    LEFT JOIN shop_txns ON true
),
sized AS (SELECT *, count(txn_ts) OVER (PARTITION BY interval_seconds, window_end) AS window_rows FROM placed)
SELECT
    interval_seconds,
    count(DISTINCT window_end) AS filled_windows,
    nullif(max(window_rows), 0) AS max_window_rows,
    avg(epoch_us(window_end) - epoch_us(txn_ts)) / 1e6 AS mean_wait_seconds,
    count(*) FILTER (began_at > window_end) AS late_rows
FROM sized
GROUP BY interval_seconds
