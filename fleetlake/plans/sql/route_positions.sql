SELECT id_veiculo, time_text AS timestamp_posicao, latitude, longitude, velocidade, direcao, id_linha,
    nome_linha, data_ingestao, routed.timestamp_posicao AS position_time, route
FROM routed
