-- The source's rows on the last seven dates, and the lake's rows on all others.
WITH clock AS (SELECT (max(committed_at) AT TIME ZONE 'UTC')::DATE AS today FROM shop_txns)
SELECT txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
FROM shop_txns
WHERE (SELECT today FROM clock) - (txn_ts AT TIME ZONE 'UTC')::DATE BETWEEN 0 AND 6
UNION ALL
SELECT *
FROM lake_txns
WHERE ((SELECT today FROM clock) - (txn_ts AT TIME ZONE 'UTC')::DATE BETWEEN 0 AND 6) IS NOT TRUE
