SELECT conversation_id, entity_id, customer_id, call_date, market_code, reported AS channel_type, intent_type,
       category_voicebot_typification AS cat_bot, voicebot_category_process
FROM {inbound_bot_sessions}
JOIN (VALUES ('voice', 'voice'), ('message', 'bot_wsp')) channels (channel_type, reported) USING (channel_type)
WHERE is_voicebot = 1 AND is_has_queue = 0
