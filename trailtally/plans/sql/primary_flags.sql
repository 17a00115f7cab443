SELECT
    profile_id,
    identityMap['ECID'][1].id AS ecid,
    identityMap['ECID'][1]."primary" AS is_primary_ecid,
    identityMap['CRMID'][1]."primary" AS is_primary_crmid,
    identityMap['Email'][1]."primary" AS is_primary_email
FROM profile_snapshot_export
