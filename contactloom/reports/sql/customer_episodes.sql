WITH marked AS (
    SELECT *, lag(started) OVER (PARTITION BY customer_id ORDER BY started) AS previous,
           if(started <= previous + INTERVAL 24 HOUR, 0, 1) AS opens
    FROM {customer_contacts})
SELECT customer_id, episode_no, min(started) AS first_start, max(started) AS last_start, count(*) AS contacts,
       count(*) FILTER (escalated) AS escalated_contacts
FROM (SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY started)::INT AS episode_no FROM marked)
GROUP BY ALL
