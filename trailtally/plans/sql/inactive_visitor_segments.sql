SELECT
    ecid,
    max(event_ts) AS last_event_ts,
    min(as_of::DATE - event_date)::INT AS days_inactive,
    if(days_inactive <= 90, 'at_risk', if(days_inactive <= 180, 'churned', 'deeply_churned')) AS churn_segment
FROM visitor_events
GROUP BY ecid, as_of
HAVING last_event_ts < as_of - INTERVAL 60 DAY
