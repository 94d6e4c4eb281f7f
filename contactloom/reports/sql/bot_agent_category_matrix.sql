SELECT upper(category_voicebot_typification) AS bot_category, upper(first_category) AS agent_category,
       count(DISTINCT conversation_id) AS conversations,
       conversations / sum(conversations) OVER (PARTITION BY bot_category) AS share,
       bot_category = agent_category AS agrees
FROM bot_sessions JOIN post_call USING (conversation_id)
WHERE bot_category IS NOT NULL AND agent_category IS NOT NULL
GROUP BY bot_category, agent_category
