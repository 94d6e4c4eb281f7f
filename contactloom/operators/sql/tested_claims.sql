SELECT *, if(left(language_name, 2) = 'PT', 'BR', 'SSC') AS market_code,
       [year(created_dt) BETWEEN 2024 AND 2026,
        NOT regexp_matches(tag_list, 'monoquebrado|multiquebrado|project.child', 's'),
        upper(agent_name) <> 'SYSTEM AGENT',
        subject_desc NOT ILIKE '%TEST GOPE%',
        NOT regexp_matches(agent_group_name, 'SOPORTE|SUPORTE', 'i'),
        date_trunc('second', solved_dt) > date_trunc('second', created_dt) + INTERVAL 10 SECOND,
        CASE agent_group_name = 'HVC KON BR'
            WHEN true THEN contact_form_name ILIKE 'SPECIAL SERVICES'
            WHEN false THEN upper(contact_form_name) NOT IN ('AGWS', 'WEB DEVOLUCIONES', 'URA', 'SPECIAL SERVICES')
        END] AS passes
FROM claims
