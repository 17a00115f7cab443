SELECT event_id, event_ts, partition_year, ecid, utm_medium, referrer_url, acquisition_channel FROM flat_events
