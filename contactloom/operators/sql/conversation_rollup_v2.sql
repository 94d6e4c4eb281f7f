WITH legs AS (
    SELECT * REPLACE (bp_executive_num::VARCHAR AS bp_executive_num, aht::DOUBLE AS aht,
                      id_cola::VARCHAR AS id_cola, id_script::VARCHAR AS id_script),
           aht AS seconds, bp_executive_num AS agent
    FROM {numbered_legs})
SELECT conversation_id, min(call_date) AS call_date, min(message_type) AS message_type,
       min(market_code) AS market_code,
       list(skill_name ORDER BY leg_no) AS skill_name,
       list(factory_name ORDER BY leg_no) AS factory_name,
       list(seconds ORDER BY leg_no) AS aht_by_skill,
       list(struct_pack(skill_name, bp_executive_num, aht) ORDER BY leg_no) AS skill_lookup,
       list(struct_pack(canal_de_atencion, departamento_sag, division) ORDER BY leg_no) AS skill_lookup_area,
       list(struct_pack(fabrica_dic, id_cola, cola_con_demanda) ORDER BY leg_no) AS skill_lookup_queue,
       list(struct_pack(jefatura, subgerente, gerencia, script, id_script) ORDER BY leg_no) AS skill_lookup_team,
       nullif(list_sort(list_distinct(list(agent))), []) AS bp_executive_num
FROM legs
LEFT JOIN (SELECT conversation_id, market_code FROM {daily_bot_sessions}) USING (conversation_id)
GROUP BY conversation_id
