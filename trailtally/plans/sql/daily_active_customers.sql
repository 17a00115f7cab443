SELECT
    event_date,
    count(DISTINCT e.ecid) AS visitors,
    count(DISTINCT links.ecid) AS linked_visitors,
    count(DISTINCT links.crmid) AS customers,
    linked_visitors / visitors AS match_rate
FROM visitor_events e LEFT JOIN links ON links.ecid = e.ecid
WHERE event_ts >= as_of - INTERVAL 30 DAY AND partition_year >= 2023
GROUP BY event_date
