-- The state after each of the five steps.
WITH clock AS (SELECT time_bucket(INTERVAL 1 MINUTE, max(committed_at)) AS closed_until FROM shop_txns),
counts AS (
    SELECT count(*) FILTER (txn_ts < closed_until - INTERVAL 5 MINUTE) AS early_rows, count(*) AS closed_rows
    FROM shop_txns JOIN clock ON txn_ts < closed_until
)
SELECT 1 AS step_no, false AS refused, true AS sync_exists, early_rows AS target_rows FROM counts
UNION ALL SELECT 2, false, false, early_rows FROM counts
UNION ALL SELECT 3, true, false, early_rows FROM counts
UNION ALL SELECT 4, early_rows > 0, early_rows = 0, early_rows FROM counts
UNION ALL SELECT 5, false, true, closed_rows FROM counts
