SELECT links.crmid, event_date, count(*) AS total_events, max(event_ts) AS last_event_ts
FROM visitor_events JOIN links USING (ecid)
GROUP BY ALL
