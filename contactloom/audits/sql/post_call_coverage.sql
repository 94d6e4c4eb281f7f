WITH calls AS (
    SELECT min(conversation_date) AS called, min(load_datetime)::DATE - called AS lag_days
    FROM segments LEFT JOIN post_call USING (conversation_id)
    WHERE conversation_id IS NOT NULL AND conversation_date IS NOT NULL
    GROUP BY conversation_id)
SELECT date_trunc('month', called)::DATE AS month_start, count(*) AS conversations, count(lag_days) AS analysed,
       analysed / conversations AS coverage, avg(lag_days) AS mean_lag_days, max(lag_days)::INT AS max_lag_days,
       count(*) FILTER (lag_days > 7) AS late
FROM calls
GROUP BY month_start
