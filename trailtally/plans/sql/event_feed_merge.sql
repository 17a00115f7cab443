WITH added AS (
    SELECT DISTINCT ON (event_id) event_ts, ecid, true AS is_added
    FROM feed_lines ANTI JOIN flat_events USING (event_id)
    WHERE status = 'loaded'
    ORDER BY received_at, line_id
)
SELECT
    event_ts::DATE AS event_date,
    count(*) FILTER (NOT is_added) AS stored_rows,
    count(*) FILTER (is_added) AS added_rows,
    count(DISTINCT ecid) AS visitors
FROM (FROM added UNION ALL SELECT event_ts, ecid, false FROM flat_events)
GROUP BY ALL
