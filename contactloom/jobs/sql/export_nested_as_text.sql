SELECT * REPLACE (to_json(schema_json)::VARCHAR AS schema_json, to_json(tags)::VARCHAR AS tags) FROM table_metadata
