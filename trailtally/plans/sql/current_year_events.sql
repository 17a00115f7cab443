SELECT event_id, event_ts, partition_year, ecid FROM flat_events WHERE partition_year = year(as_of)
