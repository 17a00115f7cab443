WITH views AS (
    SELECT DISTINCT ecid, event_ts, page FROM visitor_events WHERE event_type = 'web.pageView' AND page IS NOT NULL
),
steps AS (
    SELECT
        page AS from_page,
        if(lead(event_ts) OVER in_order <= event_ts + INTERVAL 30 MINUTE, lead(page) OVER in_order, NULL) AS to_page
    FROM views
    WINDOW in_order AS (PARTITION BY ecid ORDER BY event_ts, page)
)
SELECT from_page, to_page, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps
GROUP BY from_page, to_page
