SELECT id,
       'Tabla: `' || full_remote_id || '` (Referencia corta: ' || short_name || ')' || chr(10)
           || 'Descripción: ' || ifnull(description, 'None') AS heading,
       'Esquema: ' || ifnull(to_json(schema_json)::VARCHAR, 'null') AS schema_line
FROM {registered_tables}
