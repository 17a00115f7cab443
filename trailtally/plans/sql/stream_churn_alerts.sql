SELECT ecid, event_ts AS last_event_ts, event_ts + INTERVAL 60 DAY AS alert_ts
FROM (SELECT DISTINCT ecid, event_ts, as_of FROM visitor_events WHERE event_ts < as_of)
QUALIFY alert_ts < coalesce(lead(event_ts) OVER (PARTITION BY ecid ORDER BY event_ts), as_of)
