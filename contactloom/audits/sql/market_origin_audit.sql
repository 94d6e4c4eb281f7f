WITH unified AS (
    SELECT call_date, skill_name, market_code, 'ticket_language' AS origin FROM {ticket_rollup}
    UNION ALL
    SELECT call_date, skill_name, market_code,
           CASE WHEN market_code = '' THEN 'empty_code' WHEN market_code <> '' THEN 'bot_session' END
    FROM {human_bot_contacts_v1})
SELECT date_trunc('month', call_date)::DATE AS month_start,
       ifnull(if(market_code IS NULL, upper(country), if(market_code = 'BR', 'BR', NULL)), 'SSC') AS mercado,
       ifnull(origin, if(country IS NULL, 'default', 'queue_country')) AS origin, count(*) AS interactions
FROM unified LEFT JOIN queue_country ON sagg = skill_name[1]
GROUP BY ALL
