SELECT * REPLACE (conversation_date::TIMESTAMP AS conversation_date, talk_time_second::DOUBLE AS talk_time_second,
                  agent_bp_number::VARCHAR AS agent_bp_number)
FROM segments
