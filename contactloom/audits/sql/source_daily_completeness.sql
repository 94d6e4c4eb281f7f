WITH arrivals (source_table, day) AS (
    SELECT 'segments', conversation_date FROM segments
    UNION ALL SELECT 'bot_sessions', conversation_start_datetime::DATE FROM bot_sessions
    UNION ALL SELECT 'post_call', load_datetime::DATE FROM post_call
    UNION ALL SELECT 'claims', created_dt::DATE FROM claims),
grid AS (
    SELECT unnest(['segments', 'bot_sessions', 'post_call', 'claims']) AS source_table, range::DATE AS day
    FROM range(DATE '2024-01-01', DATE '2026-03-01', INTERVAL 1 DAY))
SELECT grid.source_table, grid.day, count(*) FILTER (arrivals.day = grid.day) AS row_count,
       count(*) FILTER (arrivals.day < grid.day) / 4 AS usual_rows,
       CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < usual_rows / 2 THEN 'low' ELSE 'ok' END AS status
FROM grid
LEFT JOIN arrivals ON arrivals.source_table = grid.source_table AND dayofweek(arrivals.day) = dayofweek(grid.day)
 AND arrivals.day BETWEEN grid.day - 28 AND grid.day
GROUP BY grid.source_table, grid.day
