SELECT s.ecid, s.event_ts AS started_at, min(c.event_ts) AS completed_at, completed_at IS NULL AS abandoned
FROM (FROM visitor_events WHERE is_form_start) s
LEFT JOIN (FROM visitor_events WHERE is_registration) c
    ON c.ecid = s.ecid AND c.event_ts BETWEEN s.event_ts AND s.event_ts + INTERVAL 30 MINUTE
GROUP BY s.ecid, s.event_ts
