SELECT conversation_id, min(market_code) AS market_code, count(*) AS bot_rows
FROM bot_sessions
WHERE conversation_id IS NOT NULL
GROUP BY conversation_id
