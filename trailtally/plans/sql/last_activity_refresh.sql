SELECT
    ecid,
    min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts,
    any_value(page ORDER BY event_ts DESC, event_id DESC NULLS LAST, page DESC) AS last_page,
    any_value(channel ORDER BY event_ts DESC, event_id DESC NULLS LAST, channel DESC) AS last_channel,
    count(*) AS total_events
FROM visitor_events
GROUP BY ecid
