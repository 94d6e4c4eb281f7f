SELECT id, short_name, column_no::INT AS column_no, field.name AS column_name, field.type AS source_type, field.mode,
       CASE WHEN field.mode = 'REPEATED' THEN 'TEXT'
            WHEN upper(field.type) IN ('INTEGER', 'INT64') THEN 'BIGINT'
            WHEN upper(field.type) IN ('FLOAT', 'FLOAT64') THEN 'DOUBLE PRECISION'
            WHEN upper(field.type) IN ('BOOLEAN', 'BOOL') THEN 'BOOLEAN'
            WHEN upper(field.type) IN ('TIMESTAMP', 'DATETIME') THEN 'TIMESTAMP'
            WHEN upper(field.type) = 'DATE' THEN 'DATE'
            ELSE 'TEXT' END AS storage_type
FROM (SELECT *, unnest(schema_json) AS field, generate_subscripts(schema_json, 1) AS column_no FROM table_metadata)
