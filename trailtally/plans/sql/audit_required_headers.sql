SELECT query_id, unnest(missing_fields) AS field FROM query_findings
