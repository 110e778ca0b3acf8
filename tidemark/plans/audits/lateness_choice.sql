-- The rows committed more than each allowance after the end of their minute.
WITH timed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, txn_ts) + INTERVAL 1 MINUTE AS window_end FROM shop_txns
)
SELECT
    lateness_seconds,
    count(txn_ts) AS missed_rows,
    coalesce(sum(amount_usd), 0)::DECIMAL(20, 2) AS missed_usd,
    count(*) FILTER (began_at > window_end + to_seconds(lateness_seconds)) AS missed_despite_waiting
FROM (VALUES (0::BIGINT), (60), (120), (300), (3600), (86400)) AS allowances (lateness_seconds)
LEFT JOIN timed ON committed_at > window_end + to_seconds(lateness_seconds)
GROUP BY lateness_seconds
