SELECT
    links.crmid,
    count(DISTINCT links.ecid) AS browsers,
    count(event_ts) AS total_events,
    count(DISTINCT event_date) AS active_days,
    min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts,
    min(event_ts) FILTER (is_registration) AS registration_ts,
    coalesce(any_value(channel ORDER BY event_ts DESC, event_id DESC NULLS LAST, channel DESC), 'unknown')
        AS last_channel
FROM links LEFT JOIN visitor_events e ON e.ecid = links.ecid AND event_ts < as_of
GROUP BY links.crmid
