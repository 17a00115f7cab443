SELECT DISTINCT event_id, event_ts, ecid, partition_year FROM feed_lines WHERE status = 'loaded'
