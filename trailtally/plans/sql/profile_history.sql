WITH versions AS (
    SELECT DISTINCT * EXCLUDE (is_primary_ecid), [ecid, crmid, email_hash] AS content
    FROM (FROM incoming_rows UNION ALL FROM export_rows ANTI JOIN incoming_rows USING (profile_id, updated_at))
),
changes AS (
    FROM versions QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY profile_id ORDER BY updated_at)
)
SELECT
    profile_id,
    updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY profile_id ORDER BY updated_at) AS valid_to,
    ecid,
    crmid,
    email_hash
FROM changes
