WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY ecid ORDER BY event_ts) + INTERVAL 30 MINUTE AS opens
    FROM visitor_events
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ecid ORDER BY event_ts) AS visit FROM marked)
SELECT ecid, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events
FROM numbered
GROUP BY ecid, visit
