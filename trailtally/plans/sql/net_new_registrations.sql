WITH registered AS (SELECT DISTINCT ecid, event_ts AS registration_ts FROM visitor_events WHERE is_registration),
browsers AS (SELECT ecid, min(registration_ts) AS first_ts FROM registered GROUP BY ecid),
siblings AS (
    SELECT own.ecid, min(first_ts) AS sibling_ts
    FROM links own JOIN links other USING (crmid) JOIN browsers ON browsers.ecid = other.ecid
    WHERE other.ecid <> own.ecid
    GROUP BY own.ecid
)
SELECT
    ecid,
    registration_ts,
    if(first_ts < registration_ts, 'same_browser', if(sibling_ts < registration_ts, 'same_customer', 'new')) AS kind
FROM registered JOIN browsers USING (ecid) LEFT JOIN siblings USING (ecid)
