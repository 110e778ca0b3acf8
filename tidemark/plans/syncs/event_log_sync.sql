-- The events of closed five-minute windows, with the run whose range holds each.
WITH clock AS (SELECT time_bucket(INTERVAL 5 MINUTE, max(ts)) AS closed_until FROM events)
SELECT
    event_id, ts AT TIME ZONE 'UTC' AS ts, user_id, event_type, value, props,
    CASE
        WHEN events.ts < closed_until - INTERVAL 10 DAY THEN 1
        WHEN events.ts < closed_until - INTERVAL 1 DAY THEN 2
        ELSE 3
    END AS run_no
FROM events JOIN clock ON events.ts < closed_until
