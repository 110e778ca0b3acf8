-- Both sides' counts and sums per UTC date.
WITH sides AS (
    SELECT 'source' AS side, txn_id, customer_id, merchant, category, amount_usd, currency, country, txn_ts, status
    FROM shop_txns
    UNION ALL
    SELECT 'lake', * FROM lake_txns
)
SELECT
    (txn_ts AT TIME ZONE 'UTC')::DATE AS txn_date,
    count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'lake') AS target_rows,
    coalesce(sum(amount_usd) FILTER (side = 'source'), 0)::DECIMAL(20, 2) AS source_usd,
    coalesce(sum(amount_usd) FILTER (side = 'lake'), 0)::DECIMAL(20, 2) AS target_usd,
    source_rows = target_rows AND source_usd = target_usd AS balanced
FROM sides
GROUP BY 1
