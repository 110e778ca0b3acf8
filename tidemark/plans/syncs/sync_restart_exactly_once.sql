-- Each row of the closed minutes once, with the batch whose range holds it.
WITH clock AS (SELECT time_bucket(INTERVAL 1 MINUTE, max(committed_at)) AS closed_until FROM shop_txns)
SELECT
    txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status,
    CASE
        WHEN txn_ts < closed_until - INTERVAL 6 MINUTE THEN 1
        WHEN txn_ts < closed_until - INTERVAL 3 MINUTE THEN 2
        ELSE 3
    END AS batch_no
FROM shop_txns JOIN clock ON txn_ts < closed_until
