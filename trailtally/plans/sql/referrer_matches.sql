SELECT event_id, event_ts, partition_year, ecid, referrer_url, contains(referrer_url, 'google') AS matches
FROM flat_events
