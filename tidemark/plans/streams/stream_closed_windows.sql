-- Totals of the minutes whose deadline, two minutes after their end, has passed.
WITH placed AS (
    SELECT
        *,
        time_bucket(INTERVAL 1 MINUTE, txn_ts) AS window_start,
        window_start + INTERVAL 3 MINUTE AS deadline
    FROM shop_txns
)
SELECT
    window_start,
    count(*) FILTER (committed_at <= deadline) AS txns,
    coalesce(sum(amount_usd) FILTER (committed_at <= deadline), 0)::DECIMAL(20, 2) AS gross_usd,
    count(*) FILTER (committed_at > deadline) AS late_txns
FROM placed
WHERE deadline <= (SELECT max(committed_at) FROM shop_txns)
GROUP BY window_start
