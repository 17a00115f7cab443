SELECT
    ecid,
    max(event_ts) AS last_event_ts,
    min(as_of::DATE - event_date)::INT AS days_inactive,
    days_inactive BETWEEN 60 AND 90 AS in_at_risk_band,
    days_inactive BETWEEN 91 AND 180 AS in_churned_band
FROM visitor_events
GROUP BY ecid
