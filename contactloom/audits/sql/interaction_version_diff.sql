WITH measured AS (
    SELECT conversation_id, version, count(*) AS row_count,
           string_agg(DISTINCT is_human, ',' ORDER BY is_human) AS labels, max(len(skill_name)) AS skills
    FROM (SELECT conversation_id, is_human, skill_name, 1 AS version FROM {interactions_v1}
          UNION ALL
          SELECT conversation_id, is_human, skill_name, 2 FROM {interactions_v2})
    GROUP BY ALL)
SELECT ifnull(v1.conversation_id, v2.conversation_id) AS conversation_id,
       ifnull(v1.row_count, 0) AS v1_rows, ifnull(v2.row_count, 0) AS v2_rows,
       ifnull(v1.labels, '') AS v1_labels, ifnull(v2.labels, '') AS v2_labels,
       ifnull(v1.skills, 0) AS v1_skills, ifnull(v2.skills, 0) AS v2_skills
FROM (FROM measured WHERE version = 1) v1
FULL JOIN (FROM measured WHERE version = 2) v2 ON v1.conversation_id IS NOT DISTINCT FROM v2.conversation_id
WHERE (v1_rows, v1_labels, v1_skills) <> (v2_rows, v2_labels, v2_skills)
