WITH trail (conversation_id, event_date, source_table, skill_name, category) AS (
    SELECT conversation_id, conversation_date, 'segments', queue_name, NULL FROM segments
    UNION ALL
    SELECT conversation_id, conversation_start_datetime::DATE, 'bot_sessions', NULL, category_voicebot_typification
    FROM bot_sessions
    UNION ALL
    SELECT conversation_id, load_datetime::DATE, 'post_call', NULL, first_category FROM post_call
    UNION ALL
    SELECT ticket_id, created_dt::DATE, 'claims', agent_group_name, claim_ai_typification FROM claims)
SELECT row_number() OVER (ORDER BY conversation_id NULLS FIRST, event_date NULLS FIRST, source_table,
                                   skill_name NULLS FIRST, category NULLS FIRST) AS row_no, *
FROM trail
