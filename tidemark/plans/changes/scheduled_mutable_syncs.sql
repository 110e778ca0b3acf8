-- Volume per date in a reloaded copy and in a copy that follows the change feed, after each of three daily ticks.
WITH ticks AS (
    SELECT tick_no::INT AS tick_no, moment, (moment AT TIME ZONE 'UTC')::DATE AS today
    FROM (SELECT time_bucket(INTERVAL 1 MINUTE, max(committed_at)) AS last FROM shop_txns),
         range(1, 4) AS numbers(tick_no),
         LATERAL (SELECT last - INTERVAL (24 * (3 - tick_no)) HOUR AS moment)
),
deciding AS (
    SELECT tick_no, txn_changes.*
    FROM ticks JOIN txn_changes ON published_at < moment
    WHERE txn_id IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY tick_no, txn_id ORDER BY change_seq DESC) = 1
),
reloaded AS (
    SELECT ticks.tick_no, earlier.today - age::INT AS day, max(earlier.moment) AS moment
    FROM ticks JOIN ticks earlier ON earlier.tick_no <= ticks.tick_no, range(7) AS ages(age)
    GROUP BY ALL
),
stored AS (
    SELECT 'reload' AS sync_name, tick_no, txn_ts, amount_usd
    FROM reloaded JOIN shop_txns ON day = (txn_ts AT TIME ZONE 'UTC')::DATE AND committed_at <= moment
    UNION ALL
    SELECT 'reload', tick_no, txn_ts, amount_usd
    FROM (SELECT *, (txn_ts AT TIME ZONE 'UTC')::DATE AS day FROM ticks, lake_txns)
    ANTI JOIN reloaded USING (tick_no, day)
    UNION ALL
    SELECT 'changes', tick_no, txn_ts, amount_usd FROM (FROM ticks, lake_txns) ANTI JOIN deciding USING (tick_no, txn_id)
    UNION ALL
    SELECT 'changes', tick_no, txn_ts, amount_usd FROM deciding WHERE op != 'D'
)
SELECT
    sync_name,
    tick_no,
    (txn_ts AT TIME ZONE 'UTC')::DATE AS txn_date,
    count(*) AS txns,
    sum(amount_usd)::DECIMAL(20, 2) AS gross_usd
FROM stored
GROUP BY ALL
