SELECT
    event_date,
    device_type,
    channel,
    count(DISTINCT ecid) AS unique_users,
    count(*) AS total_events,
    count(DISTINCT ecid) FILTER (ingested_at < '2024-01-01') AS users_before,
    count(*) FILTER (ingested_at < '2024-01-01') AS events_before
FROM visitor_events
WHERE event_date IN (SELECT event_date FROM visitor_events WHERE ingested_at >= '2024-01-01')
GROUP BY ALL
