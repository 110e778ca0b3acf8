-- Posted spend of the buyers who do not have exactly one customer row.
WITH buyers AS (
    SELECT
        customer_id,
        (SELECT count(*) FROM shop_customers c WHERE c.customer_id = t.customer_id) AS customer_rows,
        count(*) AS txns,
        coalesce(sum(amount_usd), 0)::DECIMAL(20, 2) AS posted_usd
    FROM lake_txns t
    WHERE status = 'POSTED'
    GROUP BY customer_id
)
SELECT *, (posted_usd * (customer_rows - 1))::DECIMAL(20, 2) AS report_error_usd
FROM buyers
WHERE customer_rows != 1
