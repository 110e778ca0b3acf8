-- The ten merchants with the highest gross volume.
SELECT merchant, count(*) AS txns, CAST(sum(amount_usd) AS DECIMAL(14, 2)) AS gross_usd
FROM lake_txns
GROUP BY ALL
ORDER BY gross_usd DESC NULLS LAST, merchant NULLS LAST
LIMIT 10
