SELECT
    nullif(
        rtrim(regexp_extract(body, '(?:^|[\r\n])[ \t]*--[ \t]*owner:[ \t]*([^ \t\r\n][^\r\n]*)', 1), ' ' || chr(9)), ''
    ) AS owner,
    date_trunc('month', make_timestamp(epoch_us(submitted_at)))::DATE AS month,
    count(*) AS queries,
    count(*) FILTER (len(keywords) > 0) AS writing_queries,
    count(*) FILTER (after_from AND NOT mentions_year) AS unfiltered_queries
FROM query_findings
GROUP BY 1, 2
