WITH cutoffs AS (SELECT make_date(2023, range, 1) AS cutoff_date FROM range(4, 12)),
known AS (
    SELECT
        cutoff_date,
        ecid,
        count(*) AS events,
        count(DISTINCT event_date) AS active_days,
        (cutoff_date - max(event_date))::INT AS days_inactive,
        coalesce(any_value(channel ORDER BY event_ts DESC, event_id DESC NULLS LAST, channel DESC), 'unknown')
            AS last_channel,
        bool_or(is_registration) AS registered
    FROM visitor_events
    JOIN cutoffs ON event_ts >= cutoff_date - 90 AND event_ts < cutoff_date AND ingested_at < cutoff_date
    GROUP BY cutoff_date, ecid
)
SELECT
    *,
    NOT EXISTS (
        FROM visitor_events e WHERE e.ecid = known.ecid AND event_ts >= cutoff_date AND event_ts < cutoff_date + 60
    ) AS churned
FROM known
