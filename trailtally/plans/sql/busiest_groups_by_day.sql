SELECT event_date, device_type, channel, count(*) AS total_events
FROM flat_events
GROUP BY ALL
ORDER BY event_date DESC NULLS LAST, total_events DESC
