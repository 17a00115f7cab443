SELECT event_id, event_ts, partition_year, ecid FROM flat_events WHERE event_ts >= as_of - INTERVAL 30 DAY
