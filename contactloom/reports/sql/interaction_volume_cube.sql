SELECT date_trunc('month', call_date)::DATE AS month_start, mercado, channel_type, is_human,
       grouping(mercado, channel_type, is_human)::INT AS totalled, count(*) AS interactions,
       count(DISTINCT conversation_id) AS conversations, count(all_agents) AS categorised
FROM {interactions_v1}
GROUP BY month_start, CUBE (mercado, channel_type, is_human)
