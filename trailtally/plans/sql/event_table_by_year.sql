SELECT
    partition_year,
    count(*) AS events,
    count(ecid) AS identified_events,
    count(event_ts) FILTER (year(event_ts) IS DISTINCT FROM partition_year) AS misfiled_events,
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts
FROM flat_events
GROUP BY partition_year
