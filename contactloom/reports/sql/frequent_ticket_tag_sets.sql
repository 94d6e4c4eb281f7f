WITH RECURSIVE tags AS (
    SELECT DISTINCT * FROM (SELECT ticket_id, unnest(string_split(lower(tag_list), ' ')) AS tag FROM claims)
    WHERE ticket_id IS NOT NULL AND tag <> ''),
total AS (SELECT count(DISTINCT ticket_id) FROM claims),
subsets AS (
    SELECT ticket_id, [tag] AS members FROM tags
    UNION ALL
    SELECT ticket_id, list_append(members, tag) FROM subsets JOIN tags USING (ticket_id) WHERE tag > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, tag) >= greatest(2, (FROM total) / 200))
SELECT array_to_string(members, ' ') AS tag_set, len(members)::INT AS set_size, count(*) AS tickets,
       count(*) / (FROM total) AS support
FROM subsets
WHERE len(members) > 1
GROUP BY members
