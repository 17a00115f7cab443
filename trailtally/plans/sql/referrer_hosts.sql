WITH referred AS (
    SELECT *, string_split(regexp_extract(referrer_url, '^[A-Za-z]+://([^/?#]*)', 1), '@')[-1] AS host_and_port
    FROM flat_events
    WHERE ecid IS NOT NULL AND referrer_url IS NOT NULL
)
SELECT
    nullif(
        translate(
            regexp_replace(host_and_port, ':\d*$', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ),
        ''
    ) AS host,
    count(*) AS events,
    count(DISTINCT ecid) AS visitors,
    count(*) FILTER (is_registration) AS registrations,
    count(*) FILTER (contains(referrer_url, 'google')) AS search_matches
FROM referred
GROUP BY 1
