SELECT
    event_date,
    count(DISTINCT ecid) AS visitors,
    count(DISTINCT ecid) FILTER (ingested_at < event_date + 1) / visitors AS known_after_0_days,
    count(DISTINCT ecid) FILTER (ingested_at < event_date + 2) / visitors AS known_after_1_days,
    count(DISTINCT ecid) FILTER (ingested_at < event_date + 4) / visitors AS known_after_3_days,
    count(DISTINCT ecid) FILTER (ingested_at < event_date + 8) / visitors AS known_after_7_days
FROM visitor_events
GROUP BY event_date
