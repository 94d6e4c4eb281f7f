SELECT conversation_id, call_date,
       list_sort(list_distinct(list(skill_name))) AS skill_name,
       list_sort(list_distinct(list(factory_name))) AS factory_name,
       market_code, message_type,
       nullif(list_sort(list_distinct(list(bp_executive_num))), []) AS bp_executive_num
FROM {eligible_segments}
LEFT JOIN bot_sessions USING (conversation_id)
GROUP BY conversation_id, call_date, market_code, message_type
