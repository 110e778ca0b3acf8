-- The source's rows in closed minutes, each as often as the source has it.
SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
FROM shop_txns
WHERE txn_ts < (SELECT time_bucket(INTERVAL 1 MINUTE, max(committed_at)) FROM shop_txns)
