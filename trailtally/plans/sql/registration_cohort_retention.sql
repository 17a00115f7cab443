WITH firsts AS (
    SELECT DISTINCT ON (ecid) ecid, event_ts AS registration_ts, event_month AS cohort_month, acquisition_channel
    FROM visitor_events
    WHERE is_registration AND event_ts < as_of
    ORDER BY event_ts, acquisition_channel
),
members AS (SELECT *, count(*) OVER (PARTITION BY cohort_month, acquisition_channel) AS cohort_size FROM firsts)
SELECT
    cohort_month,
    members.acquisition_channel,
    date_diff('month', cohort_month, event_month)::INT AS month_offset,
    cohort_size,
    count(DISTINCT ecid) AS active_users,
    active_users / cohort_size AS retention
FROM members JOIN visitor_events USING (ecid)
WHERE event_ts >= registration_ts AND event_ts < as_of
GROUP BY 1, 2, 3, 4
