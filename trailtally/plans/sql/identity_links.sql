SELECT DISTINCT ecid, crmid, email_hash, is_primary_ecid FROM export_rows WHERE ecid IS NOT NULL AND crmid IS NOT NULL
