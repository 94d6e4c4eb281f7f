WITH daily AS (
    SELECT queue_name, conversation_date, count(DISTINCT conversation_id) AS conversations
    FROM segments WHERE queue_name IS NOT NULL AND conversation_date IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, (SELECT ifnull(sum(conversations), 0) / 28 FROM daily
               WHERE queue_name = d.queue_name
                 AND d.conversation_date - conversation_date BETWEEN 1 AND 28) AS usual_conversations
    FROM daily d WHERE conversations >= 3)
SELECT *, conversations / nullif(usual_conversations, 0) AS ratio
FROM compared WHERE conversations > 4 * usual_conversations
