SELECT count(*) AS total_rows,
       count(*) FILTER (strftime(conversation_start_datetime, '%Y-%m') = '2026-02') AS month_rows
FROM bot_sessions
