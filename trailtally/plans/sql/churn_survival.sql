WITH visitors AS (
    SELECT
        coalesce(any_value(channel ORDER BY event_ts, channel), 'unknown') AS first_channel,
        (max(event_date) - min(event_date))::INT AS lifetime_days,
        max(event_ts) < as_of - INTERVAL 60 DAY AS has_left
    FROM visitor_events
    WHERE event_ts < as_of
    GROUP BY ecid, as_of
),
lifetimes AS (
    SELECT
        first_channel,
        lifetime_days,
        sum(count(*)) OVER (PARTITION BY first_channel ORDER BY lifetime_days DESC)::BIGINT AS remaining,
        count(*) FILTER (has_left) AS churned,
        count(*) FILTER (NOT has_left) AS censored
    FROM visitors
    GROUP BY first_channel, lifetime_days
)
SELECT *, product(1 - churned / remaining) OVER (PARTITION BY first_channel ORDER BY lifetime_days) AS survival
FROM lifetimes
