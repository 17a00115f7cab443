SELECT event_id, event_ts, partition_year, ecid, year(event_ts)::INT AS event_year FROM flat_events
