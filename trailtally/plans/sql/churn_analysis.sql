SELECT
    ecid,
    max(event_ts) AS last_event_ts,
    any_value(page ORDER BY event_ts DESC, event_id DESC NULLS LAST, page DESC) AS last_page,
    coalesce(any_value(channel ORDER BY event_ts DESC, event_id DESC NULLS LAST, channel DESC), 'unknown')
        AS last_channel,
    (as_of::DATE - max(event_date))::INT AS days_inactive,
    if(days_inactive <= 90, 'at_risk', if(days_inactive <= 180, 'churned', 'deeply_churned')) AS churn_segment
FROM visitor_events
WHERE event_ts >= as_of - INTERVAL 90 DAY AND partition_year >= 2023
GROUP BY ecid, as_of
HAVING last_event_ts < as_of - INTERVAL 60 DAY
