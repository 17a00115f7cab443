WITH waits AS (
    SELECT
        first(acquisition_channel ORDER BY event_ts, acquisition_channel) FILTER (is_registration)
            AS acquisition_channel,
        (epoch_us(min(event_ts) FILTER (is_registration)) - epoch_us(min(event_ts))) // 1000000 AS wait
    FROM visitor_events
    GROUP BY ecid
    HAVING bool_or(is_registration)
)
SELECT
    acquisition_channel,
    count(*) AS registrants,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_seconds,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM waits
GROUP BY acquisition_channel
