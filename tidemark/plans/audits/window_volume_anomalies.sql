-- Every hour's count against the median, and the median distance, of its weekday and hour.
WITH counted AS (
    SELECT date_trunc('hour', txn_ts AT TIME ZONE 'UTC') AS utc_hour, count(*) AS txns
    FROM lake_txns
    WHERE txn_ts IS NOT NULL
    GROUP BY ALL
),
hours AS (
    SELECT utc_hour, dayofweek(utc_hour) * 24 + hour(utc_hour) AS week_hour, coalesce(txns, 0) AS txns
    FROM (SELECT unnest(generate_series(min(utc_hour), max(utc_hour), INTERVAL 1 HOUR)) FROM counted)
        AS every_hour (utc_hour)
    LEFT JOIN counted USING (utc_hour)
),
expected AS (SELECT *, median(txns) OVER (PARTITION BY week_hour) AS expected_txns FROM hours),
baseline AS (SELECT *, median(abs(txns - expected_txns)) OVER (PARTITION BY week_hour) AS spread FROM expected)
SELECT
    utc_hour AT TIME ZONE 'UTC' AS hour_start, txns, expected_txns, spread,
    CASE
        WHEN txns < expected_txns - greatest(5 * spread, 5) THEN 'low'
        WHEN txns > expected_txns + greatest(5 * spread, 5) THEN 'high'
        ELSE 'usual'
    END AS verdict
FROM baseline
