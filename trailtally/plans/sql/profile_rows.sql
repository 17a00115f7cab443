SELECT profile_id, updated_at, ecid, crmid, email_hash FROM export_rows
