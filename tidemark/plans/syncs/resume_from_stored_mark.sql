-- The source's rows from the stored mark to the last closed window.
WITH progress AS (
    SELECT
        coalesce(last_processed_time, '-infinity') AS mark,
        interval_seconds * 1000000 AS width,
        (SELECT epoch_us(max(committed_at)) FROM shop_txns) AS now
    FROM sync_progress
    WHERE sync_name = 'shop_txns_to_lake' AND interval_seconds > 0
)
SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
FROM shop_txns JOIN progress ON txn_ts >= mark AND epoch_us(txn_ts) < now - now % width
