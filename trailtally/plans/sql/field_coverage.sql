SELECT
    event_type,
    count(*) AS events,
    count(event_ts) AS with_event_ts,
    count(ecid) AS with_ecid,
    count(page) AS with_page,
    count(channel) AS with_channel
FROM flat_events
GROUP BY event_type
