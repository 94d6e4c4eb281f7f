WITH located AS (
    SELECT unified.*,
           ifnull(if(market_code IS NULL, upper(country), if(market_code = 'BR', 'BR', NULL)), 'SSC') AS mercado
    FROM {unified_interactions} unified
    LEFT JOIN queue_country ON sagg = skill_name[1])
SELECT * REPLACE (ifnull(market_code, mercado) AS market_code) FROM located
