-- Posted transactions of the closed minutes, paired with their customer's rows.
WITH clock AS (SELECT time_bucket(INTERVAL 1 MINUTE, max(committed_at)) AS closed_until FROM shop_txns)
SELECT
    txn_id, customer_id, txn_ts, amount_usd, c.name AS customer_name, c.country AS customer_country,
    CASE
        WHEN txn_ts < closed_until - INTERVAL 24 HOUR THEN 1
        WHEN txn_ts < closed_until - INTERVAL 3 MINUTE THEN 2
        ELSE 3
    END AS run_no
FROM shop_txns
JOIN shop_customers c USING (customer_id)
JOIN clock ON txn_ts < closed_until
WHERE status = 'POSTED'
