WITH handlings AS (
    SELECT conversation_id, leg.bp_executive_num::VARCHAR AS agent_id, sum(leg.aht) AS seconds
    FROM (SELECT conversation_id, unnest(skill_lookup) AS leg FROM {conversation_rollup}) GROUP BY ALL),
reasons AS (
    SELECT DISTINCT conversation_id, entry.agent_id, entry.first_category, entry.second_category
    FROM (SELECT conversation_id, unnest(all_agents) AS entry FROM {post_call_rollup})),
shares AS (
    SELECT *, seconds / count(*) OVER (PARTITION BY conversation_id, agent_id) AS given
    FROM handlings JOIN reasons USING (conversation_id, agent_id))
SELECT first_category, second_category, count(*) AS handlings, count(DISTINCT agent_id) AS agents,
       sum(given) AS handle_seconds
FROM shares
GROUP BY ALL
