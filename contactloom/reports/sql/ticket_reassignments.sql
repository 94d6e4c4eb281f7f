WITH steps AS (
    SELECT ticket_id, lag(agent_group_name) OVER history AS from_group, agent_group_name AS to_group,
           (epoch_us(created_dt) - epoch_us(lag(created_dt) OVER history)) / 3600e6 AS waited
    FROM (SELECT DISTINCT ticket_id, created_dt, agent_group_name FROM claims)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW history AS (PARTITION BY ticket_id ORDER BY created_dt, agent_group_name))
SELECT from_group, to_group, count(*) AS moves, count(DISTINCT ticket_id) AS tickets, avg(waited) AS mean_hours
FROM steps
WHERE from_group <> to_group
GROUP BY ALL
