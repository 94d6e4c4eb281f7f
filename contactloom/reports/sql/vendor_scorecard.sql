WITH monthly AS (
    SELECT factory_name, date_trunc('month', conversation_date)::DATE AS month_start, count(*) AS legs,
           count(DISTINCT conversation_id) AS conversations, count(DISTINCT agent_bp_number) AS agents,
           avg(handle) AS mean_handle, median(handle) AS median_handle,
           avg(if(held_time_second > 0, 1, 0)) AS held_share
    FROM {timed_legs} WHERE conversation_date IS NOT NULL GROUP BY ALL)
SELECT *, (SELECT mean_handle FROM monthly
           WHERE factory_name IS NOT DISTINCT FROM m.factory_name
             AND month_start = m.month_start - INTERVAL 1 MONTH) AS previous_mean_handle
FROM monthly m
