SELECT id_linha, nome_linha, strftime(timestamp_posicao, '%Y-%m-%d') AS data_posicao,
    round(sum(velocidade::DECIMAL(18, 6)) * 1000000 / (count(*) * 10000)) / 100 AS velocidade_media,
    count(*) AS total_registros, count(DISTINCT id_veiculo) AS total_veiculos
FROM merged GROUP BY ALL
