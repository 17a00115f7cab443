SELECT event_id, event_ts, event_type, link.*
FROM (SELECT DISTINCT * EXCLUDE (profile_id, updated_at) FROM export_rows WHERE crmid IS NOT NULL) link
JOIN flat_events e ON e.ecid = link.ecid
