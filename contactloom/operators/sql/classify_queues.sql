WITH vendors AS (
    SELECT * FROM unnest(['AMC', 'KON_BR', 'SUPORTE', 'FS_CC', 'FS', 'EST_SOPORTE', 'S02_EST', 'KON', 'AEC', 'LT',
                          'HVC_BLACK', 'LAE']) WITH ORDINALITY AS listed (start, precedence))
SELECT queue_name,
       ifnull((SELECT arg_min(if(start IN ('EST_SOPORTE', 'S02_EST'), 'ESTADO', start), precedence)
               FROM vendors WHERE queue_name LIKE start || '%'), 'S/I') AS fabrica,
       factory_name,
       CASE WHEN right(queue_name, 2) IN ('PT', 'ES', 'EN') THEN right(queue_name, 2)
            WHEN regexp_matches(queue_name, '^KON.BR|^SUPORTE|BR$|^MAIN.HELPCENTER$', 's') THEN 'PT'
            ELSE if(ends_with(queue_name, 'SSC'), 'ES', 'S/I') END AS idioma,
       count(*) AS n
FROM segments
WHERE year(conversation_date) >= 2024 AND originating_direction_type = 'inbound'
  AND NOT regexp_matches(queue_name, 'GSS|CARGO')
  AND queue_name NOT IN ('EPA_TRIGGER', 'SCRIPT_FS_CONSULT', 'SCRIPT_CC_CONSULT', 'SCRIPT_BAGGAGE_PROBLEM_TRANSFER',
                         'AMC_SERVICIO_PAQUETES_FFP', 'AMC_SERVICIO_PAQUETES_NFFP')
GROUP BY queue_name, factory_name
