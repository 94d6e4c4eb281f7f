SELECT customer_id, conversation_id, min(conversation_start_datetime) AS started,
       count(*) FILTER (is_has_queue = 1) > 0 AS escalated
FROM bot_sessions
WHERE customer_id <> 'ANONYMOUS' AND conversation_id IS NOT NULL AND conversation_start_datetime IS NOT NULL
GROUP BY customer_id, conversation_id
