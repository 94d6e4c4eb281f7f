WITH visits AS (
    SELECT DISTINCT conversation_id, queue_name AS skill_name, market_code
    FROM segments LEFT JOIN bot_sessions USING (conversation_id)),
located AS (
    SELECT visits.*,
           CASE WHEN market_code IS NULL THEN ifnull(upper(country), 'SSC')
                ELSE if(market_code = 'BR', 'BR', 'SSC') END AS mercado
    FROM visits LEFT JOIN queue_country ON sagg = skill_name)
SELECT * REPLACE (ifnull(market_code, mercado) AS market_code) FROM located
