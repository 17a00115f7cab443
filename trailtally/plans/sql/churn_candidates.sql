SELECT
    ecid,
    max(event_ts) AS last_event_ts,
    any_value(page ORDER BY event_ts DESC, event_id DESC NULLS LAST, page DESC) AS last_page,
    any_value(channel ORDER BY event_ts DESC, event_id DESC NULLS LAST, channel DESC) AS last_channel
FROM visitor_events
WHERE event_ts >= as_of - INTERVAL 90 DAY AND partition_year >= 2023
GROUP BY ecid, as_of
HAVING last_event_ts < as_of - INTERVAL 60 DAY
