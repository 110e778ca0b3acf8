-- Each table's rows, split into copied, held back and untimed.
WITH syncs (source_table, minutes) AS (
    VALUES ('shop_txns', 1), ('events', 5), ('orders', 60), ('lineitem', 60)
),
times AS (
    SELECT 'shop_txns' AS source_table, txn_ts AS moment FROM shop_txns
    UNION ALL SELECT 'events', ts AT TIME ZONE 'UTC' FROM events
    UNION ALL SELECT 'orders', o_orderdate AT TIME ZONE 'UTC' FROM orders
    UNION ALL SELECT 'lineitem', l_shipdate AT TIME ZONE 'UTC' FROM lineitem
),
edges AS (
    SELECT source_table, time_bucket(to_minutes(minutes), max(moment)) AS closed_until
    FROM syncs LEFT JOIN times USING (source_table)
    GROUP BY source_table, minutes
)
SELECT
    edges.*,
    count(times.source_table) AS source_rows,
    count(*) FILTER (moment < closed_until) AS target_rows,
    count(*) FILTER (moment >= closed_until) AS held_rows,
    count(times.source_table) - count(moment) AS untimed_rows
FROM edges LEFT JOIN times USING (source_table)
GROUP BY ALL
