WITH aged AS (
    SELECT *, min(event_date) OVER (PARTITION BY ecid) AS first_date FROM visitor_events WHERE event_ts < as_of
),
visitors AS (
    SELECT
        first_date,
        as_of::DATE - first_date AS age,
        min(event_date - first_date) FILTER (event_date > first_date) AS back_after
    FROM aged
    GROUP BY ecid, first_date, as_of
)
SELECT
    date_trunc('week', first_date)::DATE AS first_week,
    count(*) AS new_visitors,
    avg(if(back_after <= 1, 1, 0)) FILTER (age > 1) AS back_by_day_1,
    avg(if(back_after <= 7, 1, 0)) FILTER (age > 7) AS back_by_day_7,
    avg(if(back_after <= 30, 1, 0)) FILTER (age > 30) AS back_by_day_30
FROM visitors
GROUP BY 1
