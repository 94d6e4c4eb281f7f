WITH tagged AS (
    SELECT 'table_metadata' AS catalog_name, id, unnest(tags) AS tag FROM table_metadata
    UNION ALL SELECT 'saved_queries', id, unnest(tags) FROM saved_queries)
SELECT catalog_name, tag, row_number() OVER (PARTITION BY catalog_name ORDER BY tag) AS tag_no,
       count(DISTINCT id) AS entries
FROM tagged
WHERE tag IS NOT NULL
GROUP BY catalog_name, tag
