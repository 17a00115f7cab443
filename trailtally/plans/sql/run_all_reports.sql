SELECT 'daily_active_users' AS report, count(DISTINCT (event_date, device_type, channel)) AS row_count
FROM visitor_events
WHERE event_ts >= as_of - INTERVAL 30 DAY AND partition_year >= 2023
UNION ALL
SELECT 'new_user_registrations', count(*)
FROM visitor_events
WHERE is_registration AND event_ts >= as_of - INTERVAL 7 DAY AND partition_year = 2024
UNION ALL
SELECT 'churn_analysis', count(DISTINCT ecid) - count(DISTINCT ecid) FILTER (event_ts >= as_of - INTERVAL 60 DAY)
FROM visitor_events
WHERE event_ts >= as_of - INTERVAL 90 DAY AND partition_year >= 2023
UNION ALL
SELECT 'identity_resolution', count(DISTINCT (crmid, ecid, email_hash))
FROM export_rows
WHERE crmid IS NOT NULL AND ecid IN (SELECT ecid FROM visitor_events WHERE event_ts >= as_of - INTERVAL 7 DAY)
UNION ALL
SELECT 'event_preview', least(count(*), 10) FROM flat_events WHERE partition_year = 2024
