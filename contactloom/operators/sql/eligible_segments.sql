SELECT DISTINCT conversation_id, conversation_date AS call_date, queue_name AS skill_name, factory_name,
       talk_time_second + ifnull(held_time_second, 0) AS aht, message_type, agent_bp_number AS bp_executive_num
FROM {leg_outcomes}
WHERE fault IS NULL
