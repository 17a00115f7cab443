WITH visitors AS (
    SELECT ecid, max(event_ts) AS last_event_ts, count(DISTINCT event_date) AS active_days
    FROM visitor_events
    WHERE event_ts >= as_of - INTERVAL 365 DAY AND event_ts < as_of
    GROUP BY ecid
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_event_ts) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER ())::INT AS frequency_score
FROM visitors
