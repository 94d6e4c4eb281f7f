SELECT *,
       CASE WHEN (conversation_date BETWEEN '2024-01-01' AND '2026-02-28') IS NOT TRUE THEN 'out_of_window'
            WHEN (factory_name IN ('AeC', 'Almacontact', 'KONECTA BR', 'Konecta')) IS NOT TRUE THEN 'other_vendor'
            WHEN originating_direction_type IS DISTINCT FROM 'inbound' THEN 'not_inbound'
            WHEN talk_time_second IS NULL THEN 'no_talk_time'
            WHEN queue_name IS NULL THEN 'no_queue'
            WHEN queue_name ILIKE '%CARGO%' THEN 'cargo' END AS fault
FROM segments
