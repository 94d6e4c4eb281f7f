WITH days AS (SELECT range::DATE AS day FROM range(DATE '2024-01-01', DATE '2026-03-01', INTERVAL 1 DAY)),
records AS (
    SELECT ticket_id, created_dt::DATE AS opened, ifnull(solved_dt::DATE, 'infinity') AS closed
    FROM claims WHERE ticket_id IS NOT NULL AND created_dt IS NOT NULL),
tickets AS (SELECT min(opened) AS opened FROM records GROUP BY ticket_id)
SELECT day, count(DISTINCT ticket_id) AS open_tickets,
       count(DISTINCT ticket_id) FILTER (day - opened > 7) AS aged_tickets,
       (SELECT count(*) FROM tickets WHERE tickets.opened = day) AS new_tickets
FROM days LEFT JOIN records ON opened <= day AND day < closed
GROUP BY day
