SELECT event_id, event_ts, partition_year, ecid FROM flat_events ORDER BY event_ts DESC NULLS LAST
