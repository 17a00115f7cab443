WITH lists AS (
    SELECT profile_id, identityMap['CRMID'][1].id AS crmid, unnest(map_entries(identityMap)) AS item
    FROM profile_snapshot_export
),
entries AS (SELECT profile_id, crmid, item.key AS namespace, unnest(item.value).id AS id FROM lists)
SELECT
    namespace,
    id,
    count(DISTINCT crmid) AS customers,
    min(crmid) AS least_crmid,
    count(DISTINCT profile_id) AS profiles
FROM entries
WHERE crmid IS NOT NULL AND id IS NOT NULL AND namespace <> 'CRMID'
GROUP BY ALL
HAVING customers > 1
