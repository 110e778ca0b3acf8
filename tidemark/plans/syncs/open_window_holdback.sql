-- Rows before and from each interval's last window edge.
WITH edges AS (
    SELECT
        time_interval,
        time_bucket(time_interval::INTERVAL, (SELECT max(committed_at) FROM shop_txns)) AS closed_until
    FROM (VALUES ('1 minute'), ('5 minutes'), ('1 hour')) AS intervals (time_interval)
)
SELECT
    *,
    (SELECT count(*) FROM shop_txns WHERE txn_ts < closed_until) AS target_rows,
    (SELECT count(*) FROM shop_txns WHERE txn_ts >= closed_until) AS held_rows
FROM edges
