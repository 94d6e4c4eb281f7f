-- Gives each queue that a conversation visited a market. Running it again changes nothing.

-- Every visited queue, beside every market that the bot saw in the conversation.
CREATE OR REPLACE TABLE queue_markets AS
WITH visits AS (SELECT DISTINCT conversation_id, queue_name AS skill_name FROM segments),
     markets AS (SELECT DISTINCT conversation_id, market_code FROM bot_sessions)
SELECT conversation_id, skill_name, market_code
FROM visits LEFT JOIN markets USING (conversation_id);

-- Brazil stands alone. Where no market is known, the queue's country decides.
CREATE OR REPLACE TABLE queue_markets AS
SELECT queue_markets.*,
       coalesce(if(market_code IS NULL, upper(country), if(market_code = 'BR', 'BR', NULL)), 'SSC') AS mercado
FROM queue_markets LEFT JOIN queue_country ON sagg = skill_name;

UPDATE queue_markets SET market_code = mercado WHERE market_code IS NULL;

SELECT conversation_id, skill_name, market_code, mercado FROM queue_markets;
