SELECT time_bucket(INTERVAL 6 HOUR, conversation_start_datetime) - to_hours(back) AS window_start, channel_type,
       count(*) AS sessions, count(*) FILTER (is_has_queue = 0) AS contained, contained / sessions AS containment_rate
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM bot_sessions)
WHERE originating_direction_type = 'inbound' AND is_voicebot = 1 AND conversation_start_datetime IS NOT NULL
GROUP BY window_start, channel_type
