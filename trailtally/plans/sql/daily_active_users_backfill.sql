SELECT event_date, device_type, channel, count(DISTINCT ecid) AS unique_users, count(*) AS total_events
FROM visitor_events
WHERE year(event_ts) = 2023 AND partition_year >= 2023
GROUP BY ALL
