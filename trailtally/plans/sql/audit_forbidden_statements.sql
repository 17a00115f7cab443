SELECT query_id, unnest(keywords) AS rule FROM query_findings
