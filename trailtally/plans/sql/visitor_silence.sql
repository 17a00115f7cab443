SELECT ecid, max(event_ts) AS last_event_ts, min(as_of::DATE - event_date)::INT AS days_inactive
FROM visitor_events
GROUP BY ecid
