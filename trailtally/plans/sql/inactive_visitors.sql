SELECT ecid, max(event_ts) AS last_event_ts
FROM visitor_events
GROUP BY ecid, as_of
HAVING last_event_ts < as_of - INTERVAL 60 DAY
