-- The runs whose command holds the text, newest first.
SELECT *
FROM sync_runs
WHERE contains(command, 'txns_to_lake')
ORDER BY started_at DESC NULLS LAST, run_id DESC
