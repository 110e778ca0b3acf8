-- The rows committed after the end of their minute.
SELECT
    txn_id, txn_ts, amount_usd,
    time_bucket(INTERVAL 1 MINUTE, txn_ts) + INTERVAL 1 MINUTE AS window_end,
    epoch_us(committed_at) - epoch_us(window_end) AS late_micros,
    if(began_at <= window_end, 'in_flight', 'backdated') AS cause
FROM shop_txns
WHERE late_micros > 0
