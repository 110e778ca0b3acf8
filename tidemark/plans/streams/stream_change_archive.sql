-- Every insert, update and delete, once.
SELECT DISTINCT *
FROM txn_changes
WHERE txn_id IS NOT NULL AND op IN ('I', 'U', 'D')
