WITH marked AS (
    SELECT customer_id, conversation_id, conversation_start_datetime AS started,
           if(started < lag(started) OVER (PARTITION BY customer_id ORDER BY started) + INTERVAL 6 HOUR, 0, 1) AS opens
    FROM bot_sessions WHERE customer_id <> 'ANONYMOUS' AND conversation_id IS NOT NULL AND started IS NOT NULL)
SELECT customer_id, min(started) AS first_start, max(started) AS last_start,
       count(DISTINCT conversation_id) AS conversations
FROM (SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY started) AS burst_no FROM marked)
GROUP BY customer_id, burst_no
HAVING conversations >= 3
