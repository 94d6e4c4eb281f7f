WITH used AS (
    SELECT full_remote_id, count(DISTINCT id) AS users, max(ifnull(updated_at, created_at)) AS last_query_change
    FROM (SELECT *, unnest(mentions) AS full_remote_id FROM {query_mentions}) GROUP BY ALL),
registered AS (SELECT full_remote_id, count(*) AS entries FROM {registered_tables} GROUP BY ALL)
SELECT full_remote_id, ifnull(entries, 0) AS registrations, ifnull(users, 0) AS queries, last_query_change,
       CASE WHEN entries IS NULL THEN 'unregistered' WHEN users IS NULL THEN 'unused' ELSE 'used' END AS status
FROM used FULL JOIN registered USING (full_remote_id)
