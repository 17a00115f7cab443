SELECT event_date, device_type, channel, count(DISTINCT ecid) AS unique_users, count(*) AS total_events
FROM visitor_events
GROUP BY ALL
