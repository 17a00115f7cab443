WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY ecid ORDER BY event_ts) + INTERVAL 30 MINUTE AS opens
    FROM visitor_events
),
visits AS (
    SELECT
        ecid,
        any_value(page ORDER BY event_ts, page) AS entry_page,
        (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS length,
        bool_or(is_registration) AS registered
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ecid ORDER BY event_ts) AS visit FROM marked)
    GROUP BY ecid, visit
)
SELECT
    entry_page,
    count(*) AS sessions,
    count(DISTINCT ecid) AS visitors,
    avg((length = 0)::INT) AS bounce_rate,
    avg(length) AS mean_seconds,
    avg(registered::INT) AS registration_rate
FROM visits
GROUP BY entry_page
