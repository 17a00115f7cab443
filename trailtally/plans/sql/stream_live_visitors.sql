SELECT window_start, count(DISTINCT ecid) AS visitors, count(*) AS events
FROM (
    SELECT ecid, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM visitor_events
    WHERE ingested_at BETWEEN event_ts AND event_ts + INTERVAL 2 HOUR
)
GROUP BY window_start
