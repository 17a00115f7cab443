SELECT
    links.crmid,
    count(DISTINCT links.ecid) AS browsers,
    count(DISTINCT links.ecid) FILTER (event_ts >= as_of - INTERVAL 60 DAY) AS active_browsers,
    max(event_ts) AS last_event_ts,
    min(as_of::DATE - event_date)::INT AS days_inactive,
    CASE
        WHEN last_event_ts IS NULL THEN 'never_seen'
        WHEN active_browsers > 0 THEN 'active'
        WHEN days_inactive <= 90 THEN 'at_risk'
        WHEN days_inactive <= 180 THEN 'churned'
        ELSE 'deeply_churned'
    END AS churn_segment
FROM links LEFT JOIN visitor_events e ON e.ecid = links.ecid AND event_ts < as_of
GROUP BY links.crmid
