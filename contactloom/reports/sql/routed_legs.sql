SELECT *, first(queue_name) OVER (PARTITION BY conversation_id ORDER BY handle DESC, queue_name) AS main_queue
FROM {timed_legs}
WHERE conversation_id IS NOT NULL AND queue_name IS NOT NULL
