SELECT
    partition_year,
    count(*) FILTER (event_ts < as_of) AS past_events,
    count(*) FILTER (event_ts >= as_of) AS future_events,
    count(*) FILTER (event_date = as_of::DATE) AS events_today,
    as_of AS clock_ts,
    as_of::DATE AS clock_date
FROM flat_events
GROUP BY ALL
