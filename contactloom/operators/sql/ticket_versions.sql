WITH records AS (
    SELECT 'v1' AS version, * FROM {tested_claims} WHERE passes = repeat([true], 7)
    UNION ALL
    SELECT 'v2', * FROM {tested_claims} WHERE year(created_dt) >= 2024 AND passes[2:] = repeat([true], 6))
SELECT version, ticket_id AS conversation_id, min(created_dt::DATE) AS call_date,
       list_sort(list_distinct(list(agent_group_name))) AS skill_name,
       list_sort(list_distinct(list(ifnull(factory_name, 'NO_FACTORY')))) AS factory_name,
       any_value(market_code ORDER BY created_dt DESC, market_code DESC) AS market_code,
       'CASES' AS channel_type,
       any_value(claim_ai_typification ORDER BY created_dt DESC, claim_ai_typification DESC) AS cat_bot,
       'HUMAN' AS is_human,
       any_value(claim_ai_subtypification ORDER BY created_dt DESC, claim_ai_subtypification DESC) AS cat_pca
FROM records
GROUP BY version, ticket_id
