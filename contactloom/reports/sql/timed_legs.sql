SELECT DISTINCT *, talk_time_second + ifnull(held_time_second, 0) AS handle
FROM segments
WHERE talk_time_second IS NOT NULL
