WITH lines AS (
    SELECT query_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT query_id, regexp_split_to_array(sql, '\r\n|\r|\n') AS parts FROM query_log)
),
blocks AS (
    SELECT *, count(*) FILTER (NOT starts_with(line, '--   ')) OVER (PARTITION BY query_id ORDER BY position) AS block
    FROM lines
),
headers AS (
    SELECT
        *,
        regexp_extract(line, '^[ \t]*--[ \t]*([a-z_]+):', 1) AS field,
        trim(line[strpos(line, ':') + 1:], ' ' || chr(9)) AS value
    FROM blocks
    WHERE field <> '' AND value <> ''
    QUALIFY position = min(position) OVER (PARTITION BY query_id, field)
),
resolved AS (
    SELECT
        *,
        (
            SELECT string_agg(trim(b.line[3:], ' ' || chr(9)), ' ' ORDER BY b.position)
            FROM blocks b
            WHERE b.query_id = h.query_id AND b.block = h.block AND b.position > h.position
        ) AS folded,
        list_distinct([nullif(trim(tag, ' ' || chr(9)), '') FOR tag IN string_split(value, ',')]) AS pieces
    FROM headers h
)
SELECT
    query_id,
    min(value) FILTER (field = 'name') AS name,
    min(if(value = '>', folded, value)) FILTER (field = 'description') AS description,
    min(value) FILTER (field = 'category') AS category,
    min(value) FILTER (field = 'owner') AS owner,
    min(value) FILTER (field = 'last_updated') AS last_updated,
    min(nullif(array_to_string(list_sort(pieces), ','), '')) FILTER (field = 'tags') AS tags
FROM query_log LEFT JOIN resolved USING (query_id)
GROUP BY query_id
