SELECT event_id, ecid, crmid, email_hash FROM flat_events
