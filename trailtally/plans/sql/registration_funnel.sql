WITH visitors AS (
    SELECT ecid, min(event_month) AS first_month, min(event_ts) FILTER (page = 'signup') AS viewed_at
    FROM visitor_events
    GROUP BY ecid
),
starters AS (
    SELECT ecid, min(event_ts) AS started_at
    FROM visitor_events JOIN visitors USING (ecid)
    WHERE is_form_start AND event_ts >= viewed_at
    GROUP BY ecid
),
completers AS (
    SELECT ecid, min(event_ts) AS completed_at
    FROM visitor_events JOIN starters USING (ecid)
    WHERE is_registration AND event_ts >= started_at
    GROUP BY ecid
)
SELECT
    first_month,
    count(*) AS visitors,
    count(viewed_at) AS viewed,
    count(started_at) AS started,
    count(completed_at) AS completed
FROM visitors LEFT JOIN starters USING (ecid) LEFT JOIN completers USING (ecid)
GROUP BY first_month
