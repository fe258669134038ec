SELECT DISTINCT * EXCLUDE (data_ingestao) FROM valid
