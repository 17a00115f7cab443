SELECT
    ecid,
    any_value(page ORDER BY event_ts DESC, event_id DESC NULLS LAST, page DESC) AS last_page,
    any_value(channel ORDER BY event_ts DESC, event_id DESC NULLS LAST, channel DESC) AS last_channel,
    any_value(country_code ORDER BY event_ts DESC, event_id DESC NULLS LAST, country_code DESC) AS last_country_code
FROM visitor_events
GROUP BY ecid
