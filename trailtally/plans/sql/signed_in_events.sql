SELECT event_id, event_ts, partition_year, ecid, crmid FROM flat_events WHERE ecid IS NOT NULL AND crmid IS NOT NULL
