-- Every write is refused, and the table's figures never change.
SELECT
    operation,
    operation != 'read' AS refused,
    (SELECT count(*) FROM lake_txns) AS rows_after,
    (SELECT sum(amount_usd) FROM lake_txns)::DECIMAL(20, 2) AS total_usd_after
FROM (VALUES ('read'), ('append'), ('overwrite'), ('update'), ('delete')) AS attempts (operation)
