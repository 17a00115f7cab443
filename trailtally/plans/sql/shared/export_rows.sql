SELECT
    profile_id,
    make_timestamp(epoch_us(updated_at)) AS updated_at,
    identityMap['ECID'][1].id AS ecid,
    identityMap['CRMID'][1].id AS crmid,
    identityMap['Email'][1].id AS email_hash,
    identityMap['ECID'][1]."primary" AS is_primary_ecid
FROM profile_snapshot_export
