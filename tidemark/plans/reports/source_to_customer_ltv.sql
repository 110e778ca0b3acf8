-- Lifetime posted spend over the source's closed minutes.
SELECT
    c.country,
    c.name AS customer_name,
    count(t.txn_id) AS num_txns,
    CAST(sum(t.amount_usd) AS DECIMAL(14, 2)) AS lifetime_txn_usd
FROM shop_txns t JOIN shop_customers c USING (customer_id)
WHERE t.status = 'POSTED'
    AND t.txn_ts < (SELECT time_bucket(INTERVAL 1 MINUTE, max(committed_at)) FROM shop_txns)
GROUP BY ALL
ORDER BY lifetime_txn_usd DESC NULLS LAST
