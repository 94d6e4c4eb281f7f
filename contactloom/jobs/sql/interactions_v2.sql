WITH unified AS (
    FROM {human_bot_contacts_v2}
    UNION ALL BY NAME
    SELECT * EXCLUDE (version) FROM {ticket_versions} WHERE version = 'v2')
SELECT unified.* EXCLUDE (market_code, cat_pca), second_category, third_category, all_agents,
       ifnull(cat_pca, first_category) AS cat_pca,
       ifnull(CASE ifnull(market_code, '') WHEN '' THEN upper(country) WHEN 'BR' THEN 'BR' END, 'SSC') AS mercado,
       ifnull(market_code, mercado) AS market_code
FROM unified
LEFT JOIN {post_call_rollup} USING (conversation_id)
LEFT JOIN queue_country ON sagg = skill_name[1]
