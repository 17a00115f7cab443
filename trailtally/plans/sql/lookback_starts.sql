SELECT
    event_id, event_ts, partition_year, ecid,
    event_ts - INTERVAL 30 DAY AS lookback_ts,
    event_date - 30 AS lookback_date
FROM flat_events
