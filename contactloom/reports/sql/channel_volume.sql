SELECT canal, count(*) AS total_registros, sum(ifnull(factor, 1)) AS volumen_total
FROM volume_facts
WHERE call_date BETWEEN '2025-01-01' AND '2025-12-31'
GROUP BY canal
