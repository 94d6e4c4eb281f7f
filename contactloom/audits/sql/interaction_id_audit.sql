WITH origins AS (
    SELECT conversation_id, 'final' AS origin FROM {interactions_v1}
    UNION ALL SELECT conversation_id, if(skill_name IS NULL, 'bot', 'agent') FROM {human_bot_contacts_v1}
    UNION ALL SELECT conversation_id, 'ticket' FROM {ticket_rollup})
SELECT conversation_id, count(*) FILTER (origin = 'final') AS total_rows,
       count(*) FILTER (origin = 'agent') AS agent_rows, count(*) FILTER (origin = 'bot') AS bot_only_rows,
       count(*) FILTER (origin = 'ticket') AS ticket_rows,
       total_rows - agent_rows - bot_only_rows - ticket_rows AS country_extra_rows
FROM origins
GROUP BY conversation_id
HAVING total_rows > 1
