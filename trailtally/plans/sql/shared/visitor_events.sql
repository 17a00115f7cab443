SELECT * FROM flat_events WHERE ecid IS NOT NULL AND event_ts IS NOT NULL
