SELECT DISTINCT ON (id_veiculo, time_text) id_veiculo, time_text AS timestamp_posicao, latitude, longitude,
    velocidade, direcao, id_linha, nome_linha, data_ingestao
FROM routed
ORDER BY data_ingestao DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
    velocidade DESC NULLS LAST, direcao DESC NULLS LAST, id_linha DESC NULLS LAST, nome_linha DESC NULLS LAST
