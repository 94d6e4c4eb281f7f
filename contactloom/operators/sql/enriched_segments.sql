SELECT DISTINCT * EXCLUDE (queue)
FROM {eligible_segments}
LEFT JOIN {stripped_skills} ON queue = regexp_replace(skill_name, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
