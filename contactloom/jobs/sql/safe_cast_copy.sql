WITH converted AS (
    SELECT *, try_cast(regexp_extract(ticket_id, '^[\x00-\x20\x7F]*([+-]?[0-9]+)[\x00-\x20\x7F]*$', 1) AS BIGINT) AS number
    FROM claims
)
SELECT * EXCLUDE (number) REPLACE (number AS ticket_id, created_dt::DATE AS created_dt),
       CASE WHEN converted.ticket_id IS NOT NULL AND number IS NULL
            THEN [{'column_name': 'ticket_id', 'original_text': converted.ticket_id}] ELSE [] END AS failed_values
FROM converted
