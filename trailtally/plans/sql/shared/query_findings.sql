SELECT
    query_id,
    submitted_at,
    body,
    list_filter(
        ['ALTER', 'CREATE', 'DELETE', 'DROP', 'INSERT', 'TRUNCATE'],
        lambda word: list_contains(regexp_extract_all(capitals, '[\p{L}\p{N}_]+'), word)
    ) AS keywords,
    list_filter(
        ['category', 'description', 'name', 'owner'],
        lambda field: NOT list_contains(
            regexp_extract_all(body, '(?:^|[\r\n])[ \t]*--[ \t]*([a-z]+):[ \t]*[^ \t\r\n]', 1), field
        )
    ) AS missing_fields,
    regexp_matches(capitals, 'FROM[[:space:]]+EXPERIENCE_EVENTS') AS after_from,
    regexp_matches(capitals, 'JOIN[[:space:]]+EXPERIENCE_EVENTS') AS after_join,
    contains(capitals, '_ACP_YEAR') AS mentions_year
FROM (
    SELECT
        *,
        coalesce(sql, '') AS body,
        translate(body, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS capitals
    FROM query_log
)
