SELECT *, regexp_replace(queue_name, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS queue FROM segments
