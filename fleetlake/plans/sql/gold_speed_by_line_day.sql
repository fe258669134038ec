SELECT id_linha, nome_linha, data_posicao,
    round(sum(millionths) / (count(*) * 10000)) / 100 AS velocidade_media,
    count(*) AS total_registros, count(DISTINCT id_veiculo) AS total_veiculos
FROM readings GROUP BY ALL
