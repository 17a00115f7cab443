SELECT
    ecid,
    max(event_ts) AS last_event_ts,
    any_value(page ORDER BY event_ts DESC, event_id DESC NULLS LAST, page DESC) AS last_page,
    coalesce(any_value(channel ORDER BY event_ts DESC, event_id DESC NULLS LAST, channel DESC), 'unknown')
        AS last_channel
FROM visitor_events
GROUP BY ecid
