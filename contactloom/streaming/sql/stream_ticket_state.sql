SELECT ticket_id, min(created_dt) AS first_created, max(created_dt) AS last_created,
       list_sort(list_distinct(list(agent_group_name))) AS teams,
       any_value(claim_ai_typification ORDER BY created_dt DESC, claim_ai_typification DESC) AS typification,
       any_value(claim_ai_subtypification ORDER BY created_dt DESC, claim_ai_subtypification DESC) AS subtypification,
       max(created_dt) FILTER (solved_dt IS NULL) IS NOT DISTINCT FROM last_created AS is_open
FROM claims
WHERE ticket_id IS NOT NULL AND created_dt IS NOT NULL
GROUP BY ticket_id
