SELECT
    event_month AS month,
    acquisition_channel,
    utm_source,
    utm_campaign,
    count(*) AS registrations,
    count(DISTINCT ecid) AS registrants,
    count(*) / sum(count(*)) OVER (PARTITION BY event_month) AS month_share
FROM visitor_events
WHERE is_registration
GROUP BY 1, 2, 3, 4
