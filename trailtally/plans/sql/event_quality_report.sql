SELECT
    ingested_at::DATE AS ingest_date,
    count(*) AS events,
    count(*) - count(event_id) AS no_id,
    count(*) - count(event_ts) AS no_timestamp,
    count(*) - count(ecid) AS no_ecid,
    count(event_ts) FILTER (year(event_ts) IS DISTINCT FROM partition_year) AS misfiled,
    count(*) FILTER (event_ts > ingested_at) AS ahead,
    count(*) FILTER (ingested_at > event_ts + INTERVAL 24 HOUR) AS late,
    count(event_id) FILTER (delivery > 1) AS redelivered
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS delivery FROM flat_events)
GROUP BY 1
