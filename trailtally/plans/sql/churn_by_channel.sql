WITH per_visitor AS (
    SELECT
        any_value(channel ORDER BY event_ts DESC, event_id DESC NULLS LAST, channel DESC) AS channel,
        if(max(event_ts) < as_of - INTERVAL 60 DAY, as_of::DATE - max(event_date), NULL) AS silent_days
    FROM visitor_events
    WHERE event_ts >= as_of - INTERVAL 365 DAY AND event_ts < as_of
    GROUP BY ecid, as_of
)
SELECT
    coalesce(channel, 'unknown') AS last_channel,
    count(*) AS visitors,
    count(*) FILTER (silent_days <= 90) AS at_risk,
    count(*) FILTER (silent_days BETWEEN 91 AND 180) AS churned,
    count(*) FILTER (silent_days > 180) AS deeply_churned,
    count(silent_days) / count(*) AS inactive_rate
FROM per_visitor
GROUP BY 1
