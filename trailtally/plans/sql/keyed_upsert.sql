SELECT DISTINCT ON (profile_id) * EXCLUDE (is_primary_ecid)
FROM (
    SELECT *, if(profile_id IN (SELECT profile_id FROM export_rows), 'updated', 'created') AS action FROM incoming_rows
    UNION ALL
    SELECT *, NULL FROM export_rows ANTI JOIN incoming_rows USING (profile_id)
)
ORDER BY updated_at DESC
