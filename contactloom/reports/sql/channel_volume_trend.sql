WITH monthly AS (
    SELECT canal, date_trunc('month', call_date)::DATE AS month_start, sum(ifnull(factor, 1)) AS volume
    FROM volume_facts WHERE call_date IS NOT NULL GROUP BY ALL)
SELECT *,
       volume / nullif((SELECT sum(volume) FROM monthly WHERE month_start = m.month_start), 0) AS month_share,
       (SELECT sum(volume) FROM monthly
        WHERE canal IS NOT DISTINCT FROM m.canal
          AND month_start BETWEEN date_trunc('year', m.month_start) AND m.month_start) AS year_to_date,
       (SELECT volume FROM monthly
        WHERE canal IS NOT DISTINCT FROM m.canal AND month_start = m.month_start - INTERVAL 1 YEAR) AS last_year_volume
FROM monthly m
