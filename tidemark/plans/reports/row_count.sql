-- The lake's rows, repeats included.
SELECT count(*) AS row_count FROM lake_txns
