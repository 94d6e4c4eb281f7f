WITH legs AS {routed_legs},
totals AS (SELECT main_queue, count(DISTINCT conversation_id) AS total FROM legs GROUP BY ALL)
SELECT main_queue, queue_name AS other_queue, count(DISTINCT conversation_id) AS conversations,
       sum(handle)::BIGINT AS other_seconds, conversations / max(total) AS share
FROM legs JOIN totals USING (main_queue)
WHERE queue_name <> main_queue
GROUP BY main_queue, queue_name
