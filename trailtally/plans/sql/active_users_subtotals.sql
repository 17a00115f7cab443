SELECT
    grouping(event_date) = 0 AS by_date,
    grouping(device_type) = 0 AS by_device,
    grouping(channel) = 0 AS by_channel,
    event_date,
    device_type,
    channel,
    count(DISTINCT ecid) AS unique_users,
    count(*) AS total_events
FROM visitor_events
WHERE event_ts >= as_of - INTERVAL 30 DAY AND partition_year >= 2023
GROUP BY CUBE (event_date, device_type, channel)
HAVING count(*) > 0
