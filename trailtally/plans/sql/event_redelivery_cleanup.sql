SELECT event_id, ingested_at, event_ts, page, count(*) OVER (PARTITION BY event_id) AS copies
FROM flat_events
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, event_ts NULLS LAST, page NULLS LAST) = 1
