WITH entries AS (
    SELECT id, regexp_extract_all(strip_accents(lower(concat_ws(
               ' ', short_name, dataset_id, table_id, description, array_to_string(tags, ' '),
               array_to_string([field.name FOR field IN schema_json], ' ')))), '[\pL\d]+') AS runs,
           [run FOR run IN runs IF NOT regexp_matches(run, '\d')] AS words,
           len(words) / avg(len(words)) OVER () AS relative_length, count(*) OVER () AS catalog_size
    FROM table_metadata),
uses AS (
    SELECT id, relative_length, catalog_size, count(*) AS repeats, count(*) OVER (PARTITION BY word) AS holders
    FROM (SELECT *, unnest(words) AS word FROM entries)
    WHERE word IN ('volumen', 'diario', 'de', 'llamadas', 'y', 'casos', 'por', 'mercado')
    GROUP BY id, relative_length, catalog_size, word),
scores AS (
    SELECT id, round(sum(ln(1 + (catalog_size - holders + 0.5) / (holders + 0.5))
                         * repeats * 2.2 / (repeats + 1.2 * (0.25 + 0.75 * relative_length))), 9) AS score
    FROM uses GROUP BY id)
SELECT id, score, row_number() OVER (ORDER BY score DESC, id)::INT AS rank, heading, schema_line
FROM scores JOIN {catalog_prompt_context} USING (id)
QUALIFY rank <= 20
