WITH outcomes AS (
    SELECT unnest(range(1, 8)) AS test_no, unnest(passes) AS passed,
           [number FOR number IN range(1, 8) IF passes[number] IS NOT TRUE] AS failed
    FROM {tested_claims})
SELECT test_no::INT AS test_no,
       count(*) FILTER (list_contains(failed, test_no)) AS failed_rows,
       count(failed) FILTER (passed IS NULL) AS failed_on_null,
       count(*) FILTER (failed[1] = test_no) AS failed_first,
       count(*) FILTER (failed = [test_no]) AS failed_only,
       count(failed) FILTER (ifnull(failed[1], 8) > test_no) AS rows_left
FROM range(1, 8) tests (test_no) LEFT JOIN outcomes USING (test_no)
GROUP BY test_no
