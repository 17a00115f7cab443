SELECT link.crmid, ecid, link.email_hash, count(*) AS total_events
FROM (SELECT DISTINCT * EXCLUDE (profile_id, updated_at) FROM export_rows WHERE crmid IS NOT NULL) link
JOIN visitor_events USING (ecid)
WHERE event_ts >= as_of - INTERVAL 7 DAY
GROUP BY ALL
