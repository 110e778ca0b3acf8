-- Both sides' row counts, overall and behind the mark.
WITH progress AS (
    SELECT coalesce(max(last_processed_time), 'infinity') AS mark
    FROM sync_progress
    WHERE sync_name = 'shop_txns_to_lake'
),
counts AS (
    SELECT
        (SELECT count(*) FROM shop_txns) AS source_rows,
        (SELECT count(*) FROM lake_txns) AS target_rows,
        (SELECT count(*) FROM shop_txns JOIN progress ON txn_ts < mark) AS closed_source_rows,
        (SELECT count(*) FROM lake_txns JOIN progress ON txn_ts < mark) AS closed_target_rows
)
SELECT *, closed_source_rows = closed_target_rows AS closed_match FROM counts
