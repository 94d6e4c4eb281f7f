WITH entries AS (SELECT id, name, tags FROM saved_queries)
SELECT 1 AS selection, * FROM entries WHERE list_contains(tags, 'voz') OR list_contains(tags, 'operación')
UNION ALL SELECT 2, * FROM entries WHERE list_contains(tags, 'BOT')
UNION ALL SELECT 3, * FROM entries
