-- The ids whose sorted lists of rows differ between the two sides.
WITH sides AS (
    SELECT 'source' AS side, txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
    FROM shop_txns
    UNION ALL
    SELECT 'lake', * FROM lake_txns
),
listed AS (
    SELECT
        txn_id,
        coalesce(list(content ORDER BY content) FILTER (side = 'source'), []) AS in_source,
        coalesce(list(content ORDER BY content) FILTER (side = 'lake'), []) AS in_lake
    FROM (
        SELECT side, txn_id, (customer_id, merchant, category, amount_usd, currency, country, txn_ts, status)
        FROM sides
        WHERE txn_id IS NOT NULL
    ) AS keyed (side, txn_id, content)
    GROUP BY txn_id
)
SELECT
    txn_id,
    CASE
        WHEN len(in_lake) = 0 THEN 'missing'
        WHEN len(in_source) = 0 THEN 'extra'
        WHEN list_has_all(in_source, in_lake) AND list_has_all(in_lake, in_source) THEN 'copies'
        ELSE 'changed'
    END AS drift,
    len(in_source) AS source_rows,
    len(in_lake) AS lake_rows
FROM listed
WHERE in_source IS DISTINCT FROM in_lake
