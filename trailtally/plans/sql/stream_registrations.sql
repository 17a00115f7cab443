SELECT DISTINCT event_id, ecid, event_ts AS registration_ts, utm_campaign, acquisition_channel
FROM visitor_events
WHERE is_registration
