SELECT id_veiculo, strftime(timestamp_posicao, '%Y-%m-%d') AS data_posicao,
    round(sum(velocidade::DECIMAL(18, 6)) * 1000000 / (count(*) * 10000)) / 100 AS velocidade_media,
    count(*) AS total_registros, count(DISTINCT id_linha) AS total_linhas,
    round(max(velocidade)::DECIMAL(18, 6), 2)::DOUBLE AS velocidade_max
FROM latest_valid GROUP BY ALL
