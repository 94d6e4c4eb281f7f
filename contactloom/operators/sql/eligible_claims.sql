SELECT ticket_id, created_dt, solved_dt, agent_group_name, factory_name, market_code, contact_form_name,
       agent_name, subject_desc, tag_list, claim_ai_typification, claim_ai_subtypification
FROM {tested_claims}
WHERE passes = repeat([true], 7)
