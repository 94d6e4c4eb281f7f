WITH nested AS (
    SELECT conversation_id,
           list(struct_pack(agent_id, first_category, second_category, third_category)
                ORDER BY agent_id NULLS FIRST, first_category NULLS FIRST, second_category NULLS FIRST,
                         third_category NULLS FIRST) AS all_agents
    FROM (SELECT *, string_split(conversation_id_original, '_')[2] AS agent_id FROM post_call)
    WHERE load_datetime::DATE BETWEEN '2024-01-01' AND '2026-02-28'
    GROUP BY conversation_id)
SELECT * RENAME (agent_id AS first_agent_id)
FROM (SELECT *, len(all_agents) AS entry_count, unnest(all_agents[1]) FROM nested)
