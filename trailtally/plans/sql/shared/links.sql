SELECT DISTINCT ecid, crmid FROM export_rows WHERE ecid IS NOT NULL AND crmid IS NOT NULL
