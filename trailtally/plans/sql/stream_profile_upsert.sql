SELECT DISTINCT ON (profile_id) profile_id, updated_at, ecid, crmid, email_hash
FROM (SELECT *, true AS is_incoming FROM incoming_rows UNION ALL SELECT *, false FROM export_rows)
ORDER BY updated_at DESC, is_incoming DESC
