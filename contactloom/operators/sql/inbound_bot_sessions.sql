SELECT *, conversation_start_datetime::DATE AS call_date
FROM bot_sessions
WHERE originating_direction_type = 'inbound' AND call_date BETWEEN '2024-01-01' AND '2026-02-28'
