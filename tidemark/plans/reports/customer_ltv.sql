-- Posted spend over every pair of a transaction and a row of its customer.
SELECT
    c.country,
    c.name AS customer_name,
    count(t.txn_id) AS num_txns,
    CAST(sum(t.amount_usd) AS DECIMAL(14, 2)) AS lifetime_txn_usd
FROM lake_txns t JOIN shop_customers c USING (customer_id)
WHERE t.status = 'POSTED'
GROUP BY ALL
ORDER BY lifetime_txn_usd DESC NULLS LAST
