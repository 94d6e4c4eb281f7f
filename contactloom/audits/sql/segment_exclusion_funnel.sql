WITH checked AS (
    SELECT *, ifnull(talk_time_second, 0) + ifnull(held_time_second, 0) AS handle,
           row_number() OVER (PARTITION BY fault, conversation_id, conversation_date, queue_name, factory_name,
                                           message_type, agent_bp_number, handle) AS copy_no
    FROM {leg_outcomes})
SELECT date_trunc('month', conversation_date)::DATE AS month_start,
       ifnull(fault, if(copy_no = 1, 'kept', 'repeat')) AS outcome,
       count(*) AS row_count, sum(handle)::BIGINT AS handle_seconds
FROM checked
GROUP BY ALL
