SELECT * EXCLUDE (version) FROM {ticket_versions} WHERE version = 'v1'
