SELECT query_id, after_from, after_join FROM query_findings WHERE (after_from OR after_join) AND NOT mentions_year
