-- The lake copy after four merges, each reading what it can see from two minutes behind the cursor on.
WITH runs AS (
    SELECT
        minutes,
        (
            SELECT if(minutes = 0, max(version_seq), min(version_seq) FILTER (updated_at >= last - to_minutes(minutes)))
            FROM txn_versions
        ) AS last_seen
    FROM (SELECT max(updated_at) AS last FROM txn_versions), (VALUES (6), (4), (2), (0)) AS ago(minutes)
),
seen AS (
    SELECT minutes, txn_versions.* FROM runs JOIN txn_versions ON version_seq <= last_seen WHERE updated_at IS NOT NULL
),
cursors AS (
    SELECT minutes, lag(max(updated_at)) OVER (ORDER BY minutes DESC) AS cursor FROM seen GROUP BY minutes
),
winners AS (
    SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
    FROM seen JOIN cursors USING (minutes)
    WHERE cursor IS NULL OR updated_at >= cursor - INTERVAL 2 MINUTE
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY updated_at DESC, version_seq DESC) = 1
)
SELECT * FROM lake_txns ANTI JOIN winners USING (txn_id)
UNION ALL
SELECT winners.* FROM winners LEFT JOIN lake_txns USING (txn_id)
