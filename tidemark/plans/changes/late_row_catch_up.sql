-- The source's rows behind the mark whose id the lake does not have.
WITH progress AS (
    SELECT coalesce(max(last_processed_time), 'infinity') AS mark
    FROM sync_progress
    WHERE sync_name = 'shop_txns_to_lake'
)
SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
FROM shop_txns ANTI JOIN lake_txns USING (txn_id)
WHERE txn_ts < (SELECT mark FROM progress)
