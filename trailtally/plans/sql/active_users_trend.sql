WITH grid AS (
    SELECT channel, DATE '2022-12-01' + unnest(range(398))::INT AS event_date
    FROM (SELECT DISTINCT channel FROM visitor_events)
),
daily AS (
    SELECT g.channel, g.event_date, count(DISTINCT ecid) AS unique_users
    FROM grid g
    LEFT JOIN visitor_events e ON e.channel IS NOT DISTINCT FROM g.channel AND e.event_date = g.event_date
    GROUP BY ALL
)
SELECT
    *,
    lag(unique_users, 7) OVER (PARTITION BY channel ORDER BY event_date) AS week_before,
    avg(unique_users) OVER four_weeks AS baseline,
    (unique_users - baseline) / nullif(stddev_samp(unique_users) OVER four_weeks, 0) AS z_score
FROM daily
WINDOW four_weeks AS (PARTITION BY channel ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY event_date >= '2023-01-01'
