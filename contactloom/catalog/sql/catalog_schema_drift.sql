WITH pairs AS (
    SELECT full_remote_id, lag(id) OVER history AS previous_id, id,
           lag(schema_json) OVER history AS old_fields, schema_json AS new_fields
    FROM {registered_tables} WHERE len(schema_json) > 0
    WINDOW history AS (PARTITION BY full_remote_id ORDER BY id)
    QUALIFY previous_id IS NOT NULL),
named AS (SELECT *, unnest(list_distinct([f.name FOR f IN old_fields || new_fields])) AS column_name FROM pairs),
typed AS (
    SELECT *, [upper(f.type) FOR f IN old_fields IF f.name = column_name] AS old_types,
              [upper(f.type) FOR f IN new_fields IF f.name = column_name] AS new_types
    FROM named)
SELECT full_remote_id, previous_id, id, column_name,
       CASE WHEN len(old_types) = 0 THEN 'added' WHEN len(new_types) = 0 THEN 'removed'
            WHEN old_types[1] IS DISTINCT FROM new_types[1] THEN 'retyped' END AS drift,
       old_types[1] AS old_type, new_types[1] AS new_type
FROM typed
WHERE drift IS NOT NULL
