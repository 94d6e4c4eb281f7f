SELECT conversation_id, call_date,
       min(COLUMNS(* EXCLUDE (conversation_id, call_date, entity_id, customer_id, conversation_start_datetime,
                              originating_direction_type)))
FROM {inbound_bot_sessions}
GROUP BY conversation_id, call_date
