-- The successful runs that do not start where the sync's earlier ranges reach.
WITH reached AS (
    SELECT
        *,
        max(range_hi) OVER (
            PARTITION BY sync_name
            ORDER BY range_lo, range_hi, run_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reach
    FROM sync_runs
    WHERE status = 'succeeded' AND sync_name IS NOT NULL AND range_lo < range_hi
)
SELECT run_id, sync_name, 'gap' AS issue, reach AS span_lo, range_lo AS span_hi
FROM reached
WHERE range_lo > reach
UNION ALL
SELECT run_id, sync_name, 'overlap', range_lo, least(reach, range_hi)
FROM reached
WHERE range_lo < reach
