SELECT (3 - grouping(gerencia) - grouping(subgerente) - grouping(jefatura))::INT AS depth,
       gerencia, subgerente, jefatura, count(*) AS legs, count(DISTINCT conversation_id) AS conversations,
       count(DISTINCT bp_executive_num) AS agents, sum(aht)::BIGINT AS total_aht, avg(aht) AS mean_aht
FROM {enriched_segments}
GROUP BY ROLLUP (gerencia, subgerente, jefatura)
HAVING count(*) > 0
