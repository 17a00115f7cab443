SELECT event_id, event_ts, partition_year, ecid, referrer_url, referrer_url IS NULL AS is_missing FROM flat_events
