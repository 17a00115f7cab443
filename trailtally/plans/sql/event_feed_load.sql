SELECT line_id, status, event_id, event_ts, partition_year, ecid, event_type, device_type, page
FROM feed_lines
WHERE status = 'loaded'
UNION ALL BY NAME
SELECT line_id, status FROM feed_lines WHERE status <> 'loaded'
