WITH ours AS (SELECT DISTINCT ON (profile_id) * FROM profile_incoming ORDER BY updated_at DESC),
theirs AS (SELECT DISTINCT ON (profile_id) * FROM profile_snapshot_export ORDER BY updated_at DESC),
compared AS (
    SELECT
        profile_id,
        concat_ws(
            ',',
            if(ours.updated_at <> theirs.updated_at, 'updated_at', NULL),
            if(
                list_sort(map_entries(ours.identityMap)) IS DISTINCT FROM list_sort(map_entries(theirs.identityMap)),
                'identityMap',
                NULL
            )
        ) AS changed_columns
    FROM ours JOIN theirs USING (profile_id)
)
SELECT profile_id, if(changed_columns = '', 'MATCH', 'CHANGED') AS status, changed_columns FROM compared
UNION ALL
SELECT profile_id, 'NEW', '' FROM ours ANTI JOIN theirs USING (profile_id)
UNION ALL
SELECT profile_id, 'MISSING', '' FROM theirs ANTI JOIN ours USING (profile_id)
