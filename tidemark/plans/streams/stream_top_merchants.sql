-- The ten merchants with the highest gross volume, numbered.
SELECT
    merchant,
    row_number() OVER (ORDER BY sum(amount_usd) DESC, merchant)::INT AS place,
    count(*) AS txns,
    CAST(sum(amount_usd) AS DECIMAL(14, 2)) AS gross_usd
FROM shop_txns
GROUP BY merchant
ORDER BY place
LIMIT 10
