SELECT * EXCLUDE (conversation_id_original, load_datetime)
FROM post_call
WHERE load_datetime::DATE BETWEEN '2024-01-01' AND '2026-02-28'
