SELECT
    query_id,
    coalesce(array_to_string(keywords, ','), '') AS forbidden,
    coalesce(array_to_string(missing_fields, ','), '') AS missing_headers,
    after_from AND NOT mentions_year AS partition_warning,
    len(keywords) + len(missing_fields) = 0 AS passed
FROM query_findings
