WITH agent AS (
    SELECT conversation_id, count(*) AS n, min(conversation_date) AS day FROM segments
    WHERE originating_direction_type = 'inbound' AND talk_time_second IS NOT NULL GROUP BY ALL),
bot AS (
    SELECT conversation_id, count(*) AS n, min(conversation_start_datetime::DATE) AS day FROM bot_sessions
    WHERE originating_direction_type = 'inbound' AND is_voicebot = 1 AND is_has_queue = 0 GROUP BY ALL)
SELECT conversation_id, if(agent.n IS NULL, 'NOT_HUMAN', if(bot.n IS NULL, 'HUMAN', 'BOTH')) AS is_human,
       ifnull(agent.n, 0) AS agent_rows, ifnull(bot.n, 0) AS bot_rows, least(agent.day, bot.day) AS first_date
FROM agent FULL JOIN bot USING (conversation_id)
WHERE conversation_id IS NOT NULL
