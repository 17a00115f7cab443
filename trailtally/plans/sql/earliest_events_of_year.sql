SELECT event_ts AS "timestamp", event_type AS eventType, event_id AS _id
FROM flat_events
WHERE partition_year = year(as_of)
ORDER BY event_ts NULLS LAST, event_id NULLS LAST, event_type NULLS LAST
LIMIT 10
