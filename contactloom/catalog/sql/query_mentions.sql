SELECT *, regexp_extract_all(sql_query, '`([\w-]+\.[\w-]+\.[\w-]+)`', 1) AS mentions FROM saved_queries
