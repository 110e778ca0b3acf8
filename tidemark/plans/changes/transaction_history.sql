-- Each insert and update, valid from its own time until that of its transaction's next change.
WITH changes AS (
    SELECT DISTINCT * FROM txn_changes WHERE txn_id IS NOT NULL AND op IN ('I', 'U', 'D')
)
SELECT
    change_seq, txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to,
    lead(op) OVER in_order AS ended_by
FROM changes
WINDOW in_order AS (PARTITION BY txn_id ORDER BY change_seq)
QUALIFY op != 'D'
