-- Three readers see the whole old table, and the last the whole merged one.
WITH winners AS (
    SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
    FROM txn_versions
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY version_seq DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS merge_action FROM lake_txns ANTI JOIN winners USING (txn_id)
    UNION ALL
    SELECT winners.*, 'updated' FROM winners JOIN lake_txns USING (txn_id)
    UNION ALL
    SELECT *, 'inserted' FROM winners ANTI JOIN lake_txns USING (txn_id)
)
SELECT
    unnest(['before', 'during_write', 'across_commit']) AS reader,
    count(*) AS row_count,
    sum(amount_usd)::DECIMAL(20, 2) AS gross_usd,
    max(txn_ts) AS latest_ts
FROM lake_txns
UNION ALL
SELECT 'after', count(*), sum(amount_usd)::DECIMAL(20, 2), max(txn_ts) FROM merged
