SELECT date_trunc('month', conversation_start_datetime)::DATE AS month_start, market_code, channel_type,
       count(*) AS sessions, count(*) FILTER (is_has_queue = 0) AS contained,
       count(*) FILTER (is_has_queue = 0 AND conversation_id IN (SELECT conversation_id FROM segments))
           AS reached_agent,
       contained / sessions AS containment_rate, (contained - reached_agent) / sessions AS net_containment_rate
FROM (SELECT DISTINCT * FROM bot_sessions)
WHERE originating_direction_type = 'inbound' AND is_voicebot = 1 AND conversation_start_datetime IS NOT NULL
GROUP BY month_start, market_code, channel_type
