SELECT
    ecid,
    event_ts AS returned_at,
    lag(event_ts) OVER (PARTITION BY ecid ORDER BY event_ts) AS left_at,
    (returned_at::DATE - left_at::DATE)::INT AS days_away,
    return_campaign
FROM (
    SELECT ecid, event_ts, min(utm_campaign) AS return_campaign FROM visitor_events WHERE event_ts < as_of GROUP BY ALL
)
QUALIFY returned_at > left_at + INTERVAL 60 DAY
