WITH stripped AS (
    SELECT
        query_id,
        regexp_replace(coalesce(sql, ''), '(?s)--[^\r\n]*|/\*.*?(\*/|$)|''.*?(''|$)|".*?("|$)|`.*?(`|$)', ' ', 'g')
            AS code,
        translate(code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS capitals,
        regexp_extract_all(capitals, '[\p{L}\p{N}_]+') AS words
    FROM query_log
)
SELECT
    query_id,
    coalesce(
        array_to_string(
            list_sort(list_intersect(words, ['ALTER', 'CREATE', 'DELETE', 'DROP', 'INSERT', 'TRUNCATE'])), ','
        ),
        ''
    ) AS forbidden,
    regexp_matches(capitals, '(FROM|JOIN)[[:space:]]+EXPERIENCE_EVENTS') AND NOT contains(capitals, '_ACP_YEAR')
        AS partition_warning
FROM stripped
