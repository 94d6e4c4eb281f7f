WITH RECURSIVE links AS (
    SELECT DISTINCT * FROM (
        SELECT unnest(mentions) AS source, mentions[1] AS target
        FROM {query_mentions} WHERE regexp_matches(sql_query, '^[\s\v]*create', 'i'))
    WHERE source <> target),
reached AS (
    SELECT source AS upstream_table, list(target) AS frontier, list_append(list(target), source) AS seen, 1 AS hops
    FROM links GROUP BY source
    UNION ALL
    SELECT upstream_table, list(DISTINCT target), seen || list(DISTINCT target), hops + 1
    FROM (SELECT *, unnest(frontier) AS source FROM reached) JOIN links USING (source)
    WHERE NOT list_contains(seen, target)
    GROUP BY upstream_table, seen, hops)
SELECT upstream_table, unnest(frontier) AS downstream_table, hops FROM reached
