-- The rows behind the mark that have a different number of copies on the two sides.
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
)
SELECT
    * EXCLUDE (side),
    count(*) FILTER (side = 'source') AS source_copies,
    count(*) FILTER (side = 'lake') AS lake_copies
FROM sides
WHERE txn_ts < (SELECT mark FROM progress) OR txn_ts IS NULL
GROUP BY ALL
HAVING source_copies != lake_copies
