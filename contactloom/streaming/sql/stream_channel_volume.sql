SELECT call_date, canal, count(*) AS total_registros, sum(ifnull(factor, 1)) AS volumen_total
FROM volume_facts
WHERE call_date IS NOT NULL
GROUP BY ALL
