-- The requests that have a bad row, with the first column at fault.
WITH converted AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(amount_text, '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(TRY_CAST(amount_text AS DECIMAL(38, 2)) AS DECIMAL(10, 2))
        END AS amount_usd,
        CASE
            WHEN ts_text = 'now' THEN received_at
            WHEN strftime(try_strptime(ts_text, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = ts_text
                AND length(ts_text) = 19 AND ts_text >= '0001'
                THEN TRY_CAST(ts_text || '+00' AS TIMESTAMPTZ)
        END AS txn_ts
    FROM txn_inbox
),
checked AS (
    SELECT
        *,
        list_position([
            txn_id IS NULL, customer_id IS NULL, merchant IS NULL, category IS NULL, amount_usd IS NULL,
            currency IS NULL, country IS NULL, txn_ts IS NULL, status IS NULL
        ], true) AS first_fault
    FROM converted
)
SELECT
    request_id,
    count(*) AS request_rows,
    count(first_fault) AS bad_rows,
    [
        'txn_id', 'customer_id', 'merchant', 'category', 'amount_text',
        'currency', 'country', 'ts_text', 'status'
    ][min(first_fault)] AS bad_column
FROM checked
GROUP BY request_id
HAVING bad_rows > 0
