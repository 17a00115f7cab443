SELECT
    country_code,
    page,
    row_number() OVER (PARTITION BY country_code ORDER BY count(DISTINCT ecid) DESC, count(*) DESC, page)::INT
        AS page_rank,
    count(DISTINCT ecid) AS visitors,
    count(*) AS views
FROM visitor_events
WHERE event_type = 'web.pageView' AND page IS NOT NULL AND event_ts >= as_of - INTERVAL 30 DAY AND event_ts < as_of
GROUP BY country_code, page
QUALIFY page_rank <= 10
