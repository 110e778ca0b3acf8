-- The source's rows in the 30 days before the last closed minute.
WITH clock AS (SELECT time_bucket(INTERVAL 1 MINUTE, max(committed_at)) AS closed_until FROM shop_txns)
SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
FROM shop_txns JOIN clock ON txn_ts >= closed_until - to_hours(30 * 24) AND txn_ts < closed_until
