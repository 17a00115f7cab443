SELECT DISTINCT ON (profile_id) * EXCLUDE (is_primary_ecid)
FROM (FROM export_rows UNION ALL FROM incoming_rows ANTI JOIN export_rows USING (profile_id))
ORDER BY updated_at DESC
