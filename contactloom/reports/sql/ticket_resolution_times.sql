WITH records AS (
    SELECT DISTINCT *, if(solved_dt >= created_dt, (epoch_us(solved_dt) - epoch_us(created_dt)) / 3600e6, NULL) AS took
    FROM claims WHERE created_dt IS NOT NULL)
SELECT agent_group_name, date_trunc('month', created_dt)::DATE AS month_start, count(*) AS records,
       count(took) AS solved, quantile_cont(took, 0.5) AS median_hours, quantile_cont(took, 0.9) AS p90_hours,
       avg(if(took <= 48, 1, 0)) AS within_48h_share
FROM records
GROUP BY ALL
