SELECT profile_id, CASE WHEN in_source AND in_target THEN 'MATCH' WHEN in_source THEN 'NEW' ELSE 'MISSING' END AS status
FROM (SELECT DISTINCT profile_id, true AS in_source FROM profile_incoming)
FULL JOIN (SELECT DISTINCT profile_id, true AS in_target FROM profile_snapshot_export) USING (profile_id)
