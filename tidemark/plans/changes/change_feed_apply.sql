-- The lake copy after each transaction's last change is applied.
WITH deciding AS (
    SELECT *
    FROM txn_changes
    WHERE txn_id IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY change_seq DESC) = 1
),
applied AS (
    SELECT * FROM lake_txns ANTI JOIN deciding USING (txn_id)
    UNION ALL
    SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
    FROM deciding
    WHERE op != 'D'
)
SELECT * FROM applied
