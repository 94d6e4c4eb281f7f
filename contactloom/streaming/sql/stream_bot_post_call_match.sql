SELECT conversation_id, conversation_start_datetime, intent_type, load_datetime, conversation_id_original,
       first_category, second_category
FROM bot_sessions JOIN post_call USING (conversation_id)
WHERE is_has_queue = 1
  AND load_datetime BETWEEN conversation_start_datetime AND conversation_start_datetime + INTERVAL 72 HOUR
