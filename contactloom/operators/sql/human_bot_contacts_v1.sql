WITH agent AS {conversation_rollup}, bot AS {contained_bot_sessions},
cases AS (
    SELECT agent.* REPLACE (ifnull(agent.market_code, bot.market_code) AS market_code),
           ifnull(message_type, channel_type) AS channel_type, cat_bot, 'BOTH' AS is_human
    FROM agent JOIN bot USING (conversation_id) WHERE channel_type = 'voice'
    UNION ALL BY NAME
    SELECT *, message_type AS channel_type, if(conversation_id IS NULL, 'NOT_HUMAN', 'HUMAN') AS is_human
    FROM agent ANTI JOIN (FROM bot WHERE channel_type = 'voice') USING (conversation_id)
    UNION ALL BY NAME
    SELECT *, 'NOT_HUMAN' AS is_human
    FROM bot ANTI JOIN agent ON agent.conversation_id = bot.conversation_id AND channel_type = 'voice')
SELECT conversation_id, call_date, skill_name, factory_name, market_code, channel_type, cat_bot, is_human,
       COLUMNS('skill_lookup.*')
FROM cases
