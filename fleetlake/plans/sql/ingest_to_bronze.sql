SELECT id_veiculo, timestamp_posicao, latitude, longitude, velocidade, direcao, id_linha, nome_linha,
    fetched_at AS data_ingestao, CAST(fetched_at AS DATE) AS data_particao
FROM api_records
