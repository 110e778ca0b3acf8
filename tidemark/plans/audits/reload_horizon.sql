-- Updates and deletes by whether their age is within each horizon.
WITH changes AS (
    SELECT DISTINCT * FROM txn_changes WHERE op IN ('U', 'D') AND txn_id IS NOT NULL
),
aged AS (
    SELECT
        change_seq,
        (changed_at AT TIME ZONE 'UTC')::DATE
            - (least(changes.txn_ts, min(lake_txns.txn_ts)) AT TIME ZONE 'UTC')::DATE AS age
    FROM changes LEFT JOIN lake_txns USING (txn_id)
    GROUP BY change_seq, changed_at, changes.txn_ts
)
SELECT
    reload_days,
    (SELECT count(*) FROM aged WHERE age < reload_days) AS covered,
    (SELECT count(*) FROM aged WHERE age >= reload_days) AS missed,
    (SELECT count(*) FROM aged WHERE age IS NULL) AS undated
FROM (VALUES (1), (3), (7), (14), (30), (90)) AS horizons (reload_days)
