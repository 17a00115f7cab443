WITH registrants AS (
    SELECT ecid, min(event_ts) AS registration_ts FROM visitor_events WHERE is_registration GROUP BY ecid
),
tagged AS (
    SELECT DISTINCT ecid, event_ts, utm_medium, utm_campaign
    FROM visitor_events
    WHERE event_type = 'web.pageView' AND utm_medium IS NOT NULL
)
SELECT
    r.ecid,
    registration_ts,
    count(event_ts) AS touches,
    first(utm_medium ORDER BY event_ts, utm_medium) AS first_medium,
    first(utm_campaign ORDER BY event_ts, utm_medium, utm_campaign NULLS FIRST) AS first_campaign,
    last(utm_medium ORDER BY event_ts, utm_medium) AS last_medium,
    last(utm_campaign ORDER BY event_ts, utm_medium, utm_campaign NULLS FIRST) AS last_campaign
FROM registrants r
LEFT JOIN tagged t ON t.ecid = r.ecid AND event_ts BETWEEN registration_ts - INTERVAL 30 DAY AND registration_ts
GROUP BY ALL
