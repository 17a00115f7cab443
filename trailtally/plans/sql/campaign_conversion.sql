WITH contacts AS (
    SELECT ecid, utm_source, utm_medium, utm_campaign, min(event_ts) AS contact_ts
    FROM visitor_events
    WHERE utm_campaign IS NOT NULL
    GROUP BY ALL
),
registrants AS (SELECT ecid, min(event_ts) AS registration_ts FROM visitor_events WHERE is_registration GROUP BY ecid)
SELECT
    utm_source,
    utm_medium,
    utm_campaign,
    count(*) AS reached,
    count(*) FILTER (registration_ts <= contact_ts + INTERVAL 7 DAY) AS converted,
    converted / reached AS conversion_rate
FROM contacts LEFT JOIN registrants USING (ecid)
WHERE registration_ts IS NULL OR registration_ts >= contact_ts
GROUP BY 1, 2, 3
