WITH calendar AS (SELECT DATE '2023-01-01' + range::INT AS event_date FROM range(367)),
active AS (SELECT DISTINCT ecid, event_date AS day FROM visitor_events)
SELECT
    event_date,
    count(DISTINCT ecid) FILTER (day = event_date) AS dau,
    count(DISTINCT ecid) FILTER (day > event_date - 7) AS wau,
    count(DISTINCT ecid) AS mau,
    dau / nullif(mau, 0) AS stickiness
FROM calendar LEFT JOIN active ON day BETWEEN event_date - 29 AND event_date
GROUP BY event_date
