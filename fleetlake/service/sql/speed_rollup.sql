SELECT CASE grouping(id_linha, data_posicao, hour_of_day)
        WHEN 0 THEN 'line_day_hour' WHEN 1 THEN 'line_day' WHEN 3 THEN 'line' WHEN 5 THEN 'day' ELSE 'total'
    END AS grain,
    id_linha, data_posicao, hour_of_day, round(sum(millionths) / (count(*) * 10000)) / 100 AS velocidade_media,
    count(*) AS total_registros, count(DISTINCT id_veiculo) AS total_veiculos
FROM (SELECT *, hour(timestamp_posicao)::INTEGER AS hour_of_day FROM readings)
GROUP BY GROUPING SETS (
    (id_linha, data_posicao, hour_of_day), (id_linha, data_posicao), (id_linha), (data_posicao), ()
)
HAVING count(*) > 0
