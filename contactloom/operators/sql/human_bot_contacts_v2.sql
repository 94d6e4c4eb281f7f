WITH agent AS {conversation_rollup_v2},
bot AS (
    SELECT conversation_id, call_date, market_code, category_voicebot_typification AS cat_bot,
           if(channel_type = 'message', 'bot_wsp', channel_type) AS channel_type
    FROM {daily_bot_sessions} WHERE is_voicebot = 1 AND is_has_queue = 0),
cases AS (
    SELECT agent.* REPLACE (ifnull(agent.market_code, bot.market_code) AS market_code),
           ifnull(message_type, channel_type) AS channel_type, cat_bot, 'BOTH' AS is_human
    FROM agent JOIN bot USING (conversation_id)
    UNION ALL BY NAME
    SELECT *, message_type AS channel_type, if(conversation_id IS NULL, 'NOT_HUMAN', 'HUMAN') AS is_human
    FROM agent ANTI JOIN bot USING (conversation_id)
    UNION ALL BY NAME
    SELECT *, 'NOT_HUMAN' AS is_human FROM bot ANTI JOIN agent USING (conversation_id))
SELECT conversation_id, call_date, skill_name, factory_name, market_code, channel_type, cat_bot, is_human,
       COLUMNS('skill_lookup.*')
FROM cases
