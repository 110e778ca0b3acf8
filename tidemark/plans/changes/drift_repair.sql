-- The dates on which some row has a different number of copies in the lake and in the source behind the
-- mark.
WITH progress AS (
    SELECT coalesce(max(last_processed_time), 'infinity') AS mark
    FROM sync_progress
    WHERE sync_name = 'shop_txns_to_lake'
),
sides AS (
    SELECT 'source' AS side, txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
    FROM shop_txns
    UNION ALL
    SELECT 'lake', * FROM lake_txns
),
copies AS (
    SELECT
        * EXCLUDE (side),
        count(*) FILTER (side = 'lake') AS stored,
        count(*) FILTER (side = 'source') AS due
    FROM sides
    WHERE side = 'lake' OR txn_ts < (SELECT mark FROM progress)
    GROUP BY ALL
)
SELECT
    (txn_ts AT TIME ZONE 'UTC')::DATE AS txn_date,
    sum(stored)::BIGINT AS rows_before,
    sum(due)::BIGINT AS rows_after,
    coalesce(sum(due * amount_usd), 0)::DECIMAL(20, 2) AS gross_usd_after
FROM copies
GROUP BY 1
HAVING bool_or(stored != due)
