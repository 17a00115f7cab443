SELECT
    event_id, event_ts, event_type, partition_year, ecid, is_primary_ecid, crmid, email_hash, device_type, channel,
    page, referrer_url, country_code, user_agent, event_name,
    utm_source, utm_medium, utm_campaign, utm_content, ingested_at
FROM flat_events
