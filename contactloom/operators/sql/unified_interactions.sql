SELECT * EXCLUDE (first_category, all_agents, entry_count, first_agent_id, second_category, third_category),
       first_category AS cat_pca, second_category, third_category, all_agents
FROM {human_bot_contacts_v1}
LEFT JOIN {post_call_rollup} USING (conversation_id)
UNION ALL BY NAME
FROM {ticket_rollup}
