SELECT id_veiculo, id_linha, data_posicao, min(timestamp_posicao) AS first_at, max(timestamp_posicao) AS last_at,
    date_diff('second', first_at, last_at) AS lead_time_s, count(*) AS positions
FROM track GROUP BY id_veiculo, id_linha, data_posicao
