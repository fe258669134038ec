SELECT * EXCLUDE (time_text, data_particao, route) FROM routed WHERE route = 'null_speed'
