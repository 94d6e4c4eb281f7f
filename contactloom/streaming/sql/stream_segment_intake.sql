SELECT DISTINCT * EXCLUDE (queue), talk_time_second + ifnull(held_time_second, 0) AS aht,
       (SELECT list_sort(list_distinct(ifnull(list(division), [])))
        FROM {stripped_skills} WHERE queue = legs.queue) AS divisions
FROM {stripped_segments} legs
WHERE conversation_id IS NOT NULL AND conversation_date IS NOT NULL
  AND talk_time_second >= 0 AND ifnull(held_time_second, 0) >= 0
