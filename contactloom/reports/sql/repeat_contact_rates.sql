WITH contacts AS {customer_contacts},
followed AS (
    SELECT *, (SELECT (epoch_us(min(started)) - epoch_us(c.started)) / 3600e6 FROM contacts
               WHERE customer_id = c.customer_id
                 AND started > c.started AND started <= c.started + INTERVAL 168 HOUR) AS waited
    FROM contacts c)
SELECT date_trunc('month', started)::DATE AS month_start, escalated, count(*) AS contacts,
       count(waited) AS repeated, count(waited) / count(*) AS repeat_rate, avg(waited) AS mean_hours_to_repeat
FROM followed
GROUP BY ALL
