WITH active AS (
    SELECT DISTINCT ecid, date_trunc('week', event_ts)::DATE AS week
    FROM visitor_events
    WHERE event_ts < '2024-01-01'
),
marked AS (SELECT *, week = min(week) OVER (PARTITION BY ecid) AS is_first FROM active)
SELECT
    coalesce(this.week, prior.week + 7) AS week_start,
    count(*) FILTER (this.is_first) AS new_users,
    count(*) FILTER (this.ecid = prior.ecid) AS retained_users,
    count(*) FILTER (NOT this.is_first AND prior.ecid IS NULL) AS returned_users,
    count(*) FILTER (this.ecid IS NULL) AS lapsed_users
FROM marked this FULL JOIN active prior ON this.ecid = prior.ecid AND this.week = prior.week + 7
WHERE week_start < '2024-01-01'
GROUP BY ALL
