WITH hourly AS (
    SELECT *, count(*) OVER (PARTITION BY ecid, date_trunc('hour', event_ts)) AS in_hour FROM visitor_events
),
visitors AS (
    SELECT
        ecid,
        count(*) AS events,
        count(*) / (SELECT count(*) FROM visitor_events) AS event_share,
        count(DISTINCT event_date) AS active_days,
        count(DISTINCT country_code) AS countries,
        max(in_hour) AS peak_hour_events
    FROM hourly
    GROUP BY ecid
)
SELECT * FROM visitors
WHERE events > (SELECT list(events ORDER BY events)[(99 * count(*) + 99) // 100] FROM visitors)
