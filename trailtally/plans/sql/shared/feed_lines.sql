SELECT
    line_id,
    received_at,
    if(json_type(doc, '$._id') = 'VARCHAR', doc ->> '$._id', NULL) AS event_id,
    if(
        regexp_full_match(
            doc ->> '$.timestamp',
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
        ),
        make_timestamp(epoch_us(try_cast(doc ->> '$.timestamp' AS TIMESTAMPTZ))),
        NULL
    ) AS event_ts,
    year(event_ts)::INT AS partition_year,
    doc ->> '$.identityMap.ECID[0].id' AS ecid,
    doc ->> '$.eventType' AS event_type,
    doc ->> '$.device.type' AS device_type,
    doc ->> '$.web.webPageDetails.name' AS page,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN coalesce(event_id, '') = '' THEN 'missing_id'
        WHEN event_ts IS NULL THEN 'bad_timestamp'
        ELSE 'loaded'
    END AS status
FROM (SELECT *, if(json_valid(payload), payload, NULL) AS doc FROM event_feed)
