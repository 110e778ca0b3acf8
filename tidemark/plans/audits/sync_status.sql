-- One sync's definition and progress.
SELECT sync_name, source_relation, interval_seconds, last_processed_time
FROM sync_progress NATURAL JOIN sync_registry
WHERE sync_name = 'shop_txns_to_lake'
