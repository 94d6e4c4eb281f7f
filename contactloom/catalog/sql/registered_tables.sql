SELECT *, replace(project_id || '.' || dataset_id || '.' || table_id, '`', '') AS full_remote_id FROM table_metadata
