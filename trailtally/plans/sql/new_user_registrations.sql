SELECT
    ecid, event_ts AS registration_ts, event_date AS registration_date, referrer_url, country_code, device_type,
    user_agent, utm_source, utm_medium, utm_campaign, utm_content, acquisition_channel
FROM visitor_events
WHERE is_registration AND event_ts >= as_of - INTERVAL 7 DAY AND partition_year = 2024
