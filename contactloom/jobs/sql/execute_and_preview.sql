WITH result AS (
    SELECT row_number() OVER (ORDER BY conversation_date NULLS FIRST, queue_name NULLS FIRST) AS row_no,
           conversation_date, queue_name, count(*) AS legs, sum(talk_time_second)::BIGINT AS talk_seconds,
           count(*) OVER () AS total_records
    FROM segments
    GROUP BY conversation_date, queue_name)
SELECT 'first' AS preview, * REPLACE (row_no::INT AS row_no) FROM result WHERE row_no <= 50
UNION ALL
SELECT 'last', * REPLACE ((row_no - greatest(total_records - 50, 0))::INT AS row_no)
FROM result WHERE row_no > total_records - 50
