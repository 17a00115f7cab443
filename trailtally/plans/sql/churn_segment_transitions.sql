WITH grid AS (
    SELECT ecid, unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH)) AS clock
    FROM (SELECT DISTINCT ecid FROM visitor_events)
),
segments AS (
    SELECT
        grid.ecid,
        clock,
        CASE
            WHEN max(event_ts) IS NULL THEN 'unseen'
            WHEN max(event_ts) >= clock - INTERVAL 60 DAY THEN 'active'
            WHEN clock::DATE - max(event_date) <= 90 THEN 'at_risk'
            WHEN clock::DATE - max(event_date) <= 180 THEN 'churned'
            ELSE 'deeply_churned'
        END AS segment
    FROM grid LEFT JOIN visitor_events e ON e.ecid = grid.ecid AND event_ts < clock
    GROUP BY grid.ecid, clock
)
SELECT a.clock::DATE AS month, a.segment AS from_segment, b.segment AS to_segment, count(*) AS visitors
FROM segments a JOIN segments b ON a.ecid = b.ecid AND b.clock = a.clock + INTERVAL 1 MONTH
WHERE a.segment <> 'unseen' OR b.segment <> 'unseen'
GROUP BY ALL
