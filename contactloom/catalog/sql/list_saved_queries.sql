SELECT id, name, if(length(description) > 50, description[:50] || '...', description) AS short_description,
       ifnull(array_to_string(tags, ', '), '') AS tags_text, 'result_' || name AS result_table
FROM saved_queries
