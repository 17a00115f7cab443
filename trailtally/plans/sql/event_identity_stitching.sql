WITH sign_ins AS (SELECT ecid, event_ts, min(crmid) AS crmid FROM visitor_events WHERE crmid IS NOT NULL GROUP BY ALL)
SELECT
    e.event_id,
    e.event_ts,
    e.ecid,
    coalesce(e.crmid, earlier.crmid, later.crmid) AS crmid,
    CASE
        WHEN e.crmid IS NOT NULL THEN 'own'
        WHEN earlier.crmid IS NOT NULL THEN 'previous'
        WHEN later.crmid IS NOT NULL THEN 'next'
        ELSE 'none'
    END AS basis
FROM visitor_events e
ASOF LEFT JOIN sign_ins earlier ON earlier.ecid = e.ecid AND e.event_ts >= earlier.event_ts
ASOF LEFT JOIN sign_ins later ON later.ecid = e.ecid AND e.event_ts < later.event_ts
