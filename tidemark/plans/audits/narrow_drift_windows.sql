-- The differing ranges of each width, of which all enclosing ranges differ too.
WITH sides AS (
    SELECT 'source' AS side, txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
    FROM shop_txns
    UNION ALL
    SELECT 'lake', * FROM lake_txns
),
widths (depth, width_minutes) AS (VALUES (0, 65536), (1, 4096), (2, 256), (3, 16), (4, 1)),
differing AS (
    SELECT
        depth,
        width_minutes,
        time_bucket(to_minutes(width_minutes), txn_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS range_start,
        count(*) FILTER (side = 'source') AS source_rows,
        count(*) FILTER (side = 'lake') AS lake_rows,
        coalesce(sum(if(side = 'source', amount_usd, -amount_usd)), 0)::DECIMAL(20, 2) AS usd_difference
    FROM sides JOIN widths ON txn_ts IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING source_rows != lake_rows OR usd_difference != 0
)
SELECT * EXCLUDE (depth)
FROM differing AS found
WHERE depth = (
    SELECT count(*)
    FROM differing AS wider
    WHERE wider.depth < found.depth
        AND found.range_start >= wider.range_start
        AND found.range_start < wider.range_start + to_minutes(wider.width_minutes)
)
