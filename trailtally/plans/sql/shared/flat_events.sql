SELECT
    _id AS event_id,
    make_timestamp(epoch_us("timestamp")) AS event_ts,
    eventType AS event_type,
    _acp_year AS partition_year,
    identityMap['ECID'][1].id AS ecid,
    identityMap['ECID'][1]."primary" AS is_primary_ecid,
    identityMap['CRMID'][1].id AS crmid,
    identityMap['Email'][1].id AS email_hash,
    device.type AS device_type,
    channel.typeAtSource AS channel,
    web.webPageDetails.name AS page,
    web.webReferrer.URL AS referrer_url,
    placeContext.geo.countryCode AS country_code,
    environment.browserDetails.userAgent AS user_agent,
    _myorg.eventName AS event_name,
    _myorg.marketing.utmSource AS utm_source,
    _myorg.marketing.utmMedium AS utm_medium,
    _myorg.marketing.utmCampaign AS utm_campaign,
    _myorg.marketing.utmContent AS utm_content,
    make_timestamp(epoch_us(ingested_at)) AS ingested_at,
    event_ts::DATE AS event_date,
    date_trunc('month', event_ts)::DATE AS event_month,
    coalesce(event_type = 'web.formFilledOut' AND event_name = 'user_registration', false) AS is_registration,
    coalesce(event_type = 'web.formStarted' AND event_name = 'user_registration', false) AS is_form_start,
    coalesce(
        MAP {'cpc': 'Paid Search', 'email': 'Email', 'social': 'Paid Social'}[utm_medium],
        if(referrer_url IS NULL, 'Direct', if(contains(referrer_url, 'google'), 'Organic Search', 'Other'))
    ) AS acquisition_channel,
    TIMESTAMP '2024-01-03 12:00:00' AS as_of
FROM experience_events
