SELECT regexp_replace(nombre_de_cola, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS queue,
       * EXCLUDE (nombre_de_cola) RENAME (fabrica AS fabrica_dic)
FROM skills
WHERE nombre_de_cola IS NOT NULL
