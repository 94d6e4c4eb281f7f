SELECT *, row_number() OVER (
           ORDER BY aht DESC, skill_name, factory_name, bp_executive_num NULLS FIRST,
                    canal_de_atencion NULLS FIRST, departamento_sag NULLS FIRST, division NULLS FIRST,
                    fabrica_dic NULLS FIRST, id_cola NULLS FIRST, cola_con_demanda NULLS FIRST,
                    jefatura NULLS FIRST, subgerente NULLS FIRST, gerencia NULLS FIRST,
                    script NULLS FIRST, id_script NULLS FIRST) AS leg_no
FROM {enriched_segments}
