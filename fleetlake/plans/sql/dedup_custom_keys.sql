SELECT DISTINCT ON (id_veiculo, id_linha) * FROM clean
ORDER BY data_ingestao DESC NULLS LAST, timestamp_posicao DESC, latitude DESC, longitude DESC,
    velocidade DESC NULLS LAST, direcao DESC NULLS LAST, nome_linha DESC NULLS LAST
