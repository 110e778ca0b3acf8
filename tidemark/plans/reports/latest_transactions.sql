-- The five newest rows. DuckDB sorts nulls last in both directions.
SELECT *
FROM lake_txns
ORDER BY txn_ts DESC, txn_id DESC, customer_id, merchant, category, amount_usd, currency, country, status
LIMIT 5
