SELECT id_veiculo, data_posicao, round(sum(millionths) / (count(*) * 10000)) / 100 AS velocidade_media,
    count(*) AS total_registros, count(DISTINCT id_linha) AS total_linhas,
    round(max(millionths) / 10000) / 100 AS velocidade_max
FROM readings GROUP BY ALL
