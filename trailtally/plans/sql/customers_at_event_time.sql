WITH versions AS (
    SELECT DISTINCT profile_id, updated_at, ecid, crmid
    FROM (FROM incoming_rows UNION ALL FROM export_rows ANTI JOIN incoming_rows USING (profile_id, updated_at))
),
periods AS (
    SELECT *, lead(updated_at, 1, 'infinity') OVER (PARTITION BY profile_id ORDER BY updated_at) AS valid_to
    FROM versions
),
matched AS (
    SELECT DISTINCT row_id, event_id, event_ts, numbered.ecid, periods.crmid
    FROM (SELECT row_number() OVER () AS row_id, * FROM flat_events) numbered
    LEFT JOIN periods ON numbered.ecid = periods.ecid AND event_ts >= updated_at AND event_ts < valid_to
)
SELECT * EXCLUDE (row_id) FROM matched
