SELECT queue_name, agent_bp_number, rank() OVER (queue ORDER BY sum(handle) DESC)::INT AS agent_rank,
       count(*) AS legs, sum(handle)::BIGINT AS handle_seconds, avg(handle) AS mean_handle,
       sum(sum(handle)) OVER queue / sum(count(*)) OVER queue AS queue_mean_handle
FROM {timed_legs}
WHERE queue_name IS NOT NULL AND agent_bp_number IS NOT NULL
GROUP BY queue_name, agent_bp_number
WINDOW queue AS (PARTITION BY queue_name)
QUALIFY agent_rank <= 3
