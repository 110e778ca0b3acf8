-- The lake copy after each transaction's latest update is merged in.
WITH winners AS (
    SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
    FROM txn_versions
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC, version_seq DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS merge_action FROM lake_txns ANTI JOIN winners USING (txn_id)
    UNION ALL
    SELECT winners.*, 'updated' FROM winners JOIN lake_txns USING (txn_id)
    UNION ALL
    SELECT *, 'inserted' FROM winners ANTI JOIN lake_txns USING (txn_id)
)
SELECT * EXCLUDE (merge_action) FROM merged
