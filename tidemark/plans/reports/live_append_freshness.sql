-- The five newest rows once the valid requests have been inserted and synced.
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
),
accepted AS (
    SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
    FROM checked
    WHERE request_id NOT IN (SELECT request_id FROM checked WHERE first_fault IS NOT NULL)
),
clock AS (
    SELECT
        (SELECT time_bucket(INTERVAL 1 MINUTE, max(committed_at)) FROM shop_txns) AS backfilled_until,
        (SELECT time_bucket(INTERVAL 1 MINUTE, max(received_at)) FROM txn_inbox)
            + INTERVAL 1 MINUTE AS synced_until
)
SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
FROM shop_txns JOIN clock ON txn_ts < greatest(backfilled_until, synced_until)
UNION ALL
SELECT accepted.* FROM accepted JOIN clock ON txn_ts >= backfilled_until AND txn_ts < synced_until
ORDER BY txn_ts DESC, txn_id DESC, customer_id, merchant, category, amount_usd, currency, country, status
LIMIT 5
