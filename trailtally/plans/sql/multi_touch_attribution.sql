WITH registrants AS (
    SELECT ecid, min(event_ts) AS registration_ts FROM visitor_events WHERE is_registration GROUP BY ecid
),
tagged AS (
    SELECT DISTINCT ecid, event_ts, utm_medium, utm_campaign
    FROM visitor_events
    WHERE event_type = 'web.pageView' AND utm_medium IS NOT NULL
),
credits AS (
    SELECT
        utm_medium,
        utm_campaign,
        coalesce(pow(0.5, (epoch_us(registration_ts) - epoch_us(event_ts)) / (7 * 86400e6)), 1) AS weight,
        1 / count(*) OVER (PARTITION BY r.ecid) AS equal_part,
        weight / sum(weight) OVER (PARTITION BY r.ecid) AS decayed_part
    FROM registrants r
    LEFT JOIN tagged t ON t.ecid = r.ecid AND event_ts BETWEEN registration_ts - INTERVAL 30 DAY AND registration_ts
)
SELECT utm_medium, utm_campaign, sum(equal_part) AS linear_credit, sum(decayed_part) AS decay_credit
FROM credits
GROUP BY ALL
