-- Readers stay five minutes behind until the refresh that follows the commit.
WITH clock AS (SELECT time_bucket(INTERVAL 1 MINUTE, max(committed_at)) AS closed_until FROM shop_txns),
stages (stage, minutes_behind) AS (VALUES ('linked', 5), ('written', 5), ('committed', 5), ('refreshed', 0))
SELECT
    stage,
    count(txn_ts) AS row_count,
    sum(amount_usd)::DECIMAL(20, 2) AS gross_usd,
    max(txn_ts) AS latest_ts
FROM stages LEFT JOIN (SELECT *, (SELECT closed_until FROM clock) AS closed_until FROM shop_txns)
    ON txn_ts < closed_until - to_minutes(minutes_behind)
GROUP BY stage
