WITH nodes AS (
    SELECT (3 - grouping(first_category) - grouping(second_category) - grouping(third_category))::INT AS depth,
           first_category, second_category, third_category, count(DISTINCT conversation_id) AS conversations
    FROM post_call WHERE conversation_id IS NOT NULL
    GROUP BY ROLLUP (first_category, second_category, third_category))
SELECT child.*, child.conversations / parent.conversations AS parent_share
FROM nodes child
JOIN nodes parent ON parent.depth = child.depth - 1
 AND (parent.depth < 1 OR parent.first_category IS NOT DISTINCT FROM child.first_category)
 AND (parent.depth < 2 OR parent.second_category IS NOT DISTINCT FROM child.second_category)
