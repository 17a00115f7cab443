SELECT event_id, event_ts, partition_year, ecid, event_date FROM flat_events
