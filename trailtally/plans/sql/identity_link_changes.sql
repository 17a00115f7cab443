WITH states_before AS (SELECT DISTINCT ON (profile_id) * FROM export_rows ORDER BY updated_at DESC),
states_after AS (
    SELECT DISTINCT ON (profile_id) *
    FROM (FROM incoming_rows UNION ALL FROM export_rows ANTI JOIN incoming_rows USING (profile_id))
    ORDER BY updated_at DESC
)
SELECT ecid, crmid, email_hash, if(count(DISTINCT side) = 2, 'MATCH', min(side)) AS status
FROM (SELECT *, 'MISSING' AS side FROM states_before UNION ALL SELECT *, 'NEW' FROM states_after)
WHERE ecid IS NOT NULL AND crmid IS NOT NULL
GROUP BY ALL
