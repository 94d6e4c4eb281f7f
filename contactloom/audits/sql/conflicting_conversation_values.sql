WITH offers AS (
    SELECT conversation_id, 'segments' AS source_table, unnest(['conversation_date', 'message_type']) AS column_name,
           unnest([conversation_date::VARCHAR, message_type]) AS offer
    FROM segments
    UNION ALL
    SELECT conversation_id, 'bot_sessions', unnest(['market_code', 'channel_type', 'category_voicebot_typification']),
           unnest([market_code, channel_type, category_voicebot_typification])
    FROM bot_sessions)
SELECT conversation_id, source_table, column_name, list_sort(list_distinct(list(offer))) AS candidates,
       count(*) AS row_count
FROM offers
WHERE conversation_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT offer) > 1
