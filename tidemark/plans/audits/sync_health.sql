-- Each declared sync's lag and run outcomes.
WITH logged AS (
    SELECT *, max(run_id) FILTER (status = 'succeeded') OVER (PARTITION BY sync_name) AS success_id
    FROM sync_runs
)
SELECT
    sync_name,
    floor(((SELECT epoch_us(max(started_at)) FROM sync_runs) - epoch_us(last_processed_time)) / 1e6)::BIGINT
        AS lag_seconds,
    count(run_id) AS runs,
    count(*) FILTER (status = 'failed') AS failed_runs,
    coalesce(sum(rows_written) FILTER (status = 'succeeded'), 0)::BIGINT AS rows_written,
    max(ended_at) FILTER (status = 'succeeded') AS last_success_at,
    count(*) FILTER (status = 'failed' AND (run_id < success_id) IS NOT TRUE) AS failures_since_success
FROM sync_registry
LEFT JOIN sync_progress USING (sync_name)
LEFT JOIN logged USING (sync_name)
GROUP BY sync_name, last_processed_time
