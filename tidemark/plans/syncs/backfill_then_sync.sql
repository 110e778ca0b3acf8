-- Each row with the run that copies it, when runs wait for open writes.
WITH times AS (
    SELECT run_no, (SELECT max(committed_at) FROM shop_txns) - to_minutes(minutes_ago) AS run_at
    FROM (VALUES (1, 5), (2, 4), (3, 1), (4, 0)) AS schedule (run_no, minutes_ago)
),
runs AS (
    SELECT run_no, run_at, time_bucket(INTERVAL 1 MINUTE, run_at) AS bound
    FROM times
),
first_mark AS (
    SELECT run_no, min(txn_ts) AS earliest
    FROM runs JOIN shop_txns ON began_at <= run_at
    GROUP BY run_no
    ORDER BY run_no
    LIMIT 1
),
ranges AS (
    SELECT runs.*, greatest(earliest, max(bound) OVER earlier_runs) AS mark
    FROM runs JOIN first_mark ON runs.run_no >= first_mark.run_no
    WINDOW earlier_runs AS (ORDER BY runs.run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status, run_no
FROM ranges JOIN shop_txns ON began_at <= run_at AND txn_ts >= mark AND txn_ts < bound
