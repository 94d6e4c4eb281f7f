WITH escalated AS (
    SELECT DISTINCT ON (conversation_id) conversation_id, intent_type
    FROM bot_sessions WHERE is_has_queue = 1 AND conversation_id IS NOT NULL
    ORDER BY conversation_start_datetime DESC NULLS LAST, intent_type DESC NULLS LAST)
SELECT intent_type, main_queue, count(DISTINCT conversation_id) AS conversations,
       ifnull(sum(handle), 0)::BIGINT AS handle_seconds,
       conversations / sum(conversations) OVER (PARTITION BY intent_type) AS share
FROM escalated LEFT JOIN {routed_legs} USING (conversation_id)
GROUP BY intent_type, main_queue
