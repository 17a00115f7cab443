SELECT device_type, channel, count(DISTINCT ecid) AS unique_users FROM flat_events GROUP BY ALL
