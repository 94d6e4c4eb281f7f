WITH traffic AS (FROM {stripped_segments} WHERE queue IS NOT NULL), entries AS {stripped_skills},
counted AS (
    SELECT queue,
           (SELECT count(*) FROM traffic WHERE queue = q.queue) AS legs,
           (SELECT count(*) FROM entries WHERE queue = q.queue) AS dictionary_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM entries) WHERE queue = q.queue) AS variants,
           (SELECT count(*) FROM traffic ANTI JOIN queue_country ON sagg = queue_name AND country IS NOT NULL
            WHERE queue = q.queue) AS legs_without_country
    FROM (SELECT queue FROM traffic UNION SELECT queue FROM entries) q)
SELECT *, CASE WHEN dictionary_rows = 0 THEN 'missing' WHEN variants > 1 THEN 'conflicting'
               WHEN legs = 0 THEN 'unused' ELSE 'ok' END AS status
FROM counted
