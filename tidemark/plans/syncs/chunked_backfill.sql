-- Greedy chunks of whole minutes, each within a sixth of the rows unless one minute exceeds that.
WITH RECURSIVE clock AS (SELECT time_bucket(INTERVAL 1 MINUTE, max(committed_at)) AS closed_until FROM shop_txns),
minutes AS MATERIALIZED (
    SELECT
        time_bucket(INTERVAL 1 MINUTE, txn_ts) AS minute_start,
        min(txn_ts) AS earliest,
        count(*) AS txns,
        sum(amount_usd) AS usd,
        sum(count(*)) OVER (ORDER BY min(txn_ts)) AS rows_through
    FROM shop_txns JOIN clock ON txn_ts < closed_until
    GROUP BY 1
),
chunks (chunk_no, rows_before, rows_done) AS (
    SELECT 0, 0::HUGEINT, 0::HUGEINT
    UNION ALL
    SELECT
        chunk_no + 1,
        rows_done,
        coalesce(
            max(rows_through) FILTER (rows_through - rows_done <= (SELECT (sum(txns) + 5) // 6 FROM minutes)),
            min(rows_through)
        )
    FROM chunks JOIN minutes ON rows_through > rows_done
    GROUP BY chunk_no, rows_done
),
figures AS (
    SELECT
        chunk_no,
        CASE WHEN chunk_no = 1 THEN min(earliest) ELSE min(minute_start) END AS range_lo,
        sum(txns)::BIGINT AS rows_written,
        sum(usd)::DECIMAL(20, 2) AS gross_usd
    FROM chunks JOIN minutes ON rows_through > rows_before AND rows_through <= rows_done
    GROUP BY chunk_no
)
SELECT
    chunk_no,
    range_lo,
    coalesce(lead(range_lo) OVER (ORDER BY chunk_no), (SELECT closed_until FROM clock)) AS range_hi,
    rows_written,
    gross_usd
FROM figures
