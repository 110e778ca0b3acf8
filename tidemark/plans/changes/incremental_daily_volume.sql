-- A fresh aggregation by date of the merged table.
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
    (txn_ts AT TIME ZONE 'UTC')::DATE AS txn_date,
    count(*) AS txns,
    CAST(sum(amount_usd) AS DECIMAL(14, 2)) AS gross_usd
FROM merged
GROUP BY ALL
