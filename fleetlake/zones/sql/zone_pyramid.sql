SELECT grid_level, floor(latitude / size)::BIGINT AS cell_lat, floor(longitude / size)::BIGINT AS cell_lon,
    round(sum(millionths) / (count(*) * 10000)) / 100 AS velocidade_media,
    count(*) AS total_registros, count(DISTINCT id_veiculo) AS total_veiculos
FROM (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS grid_level, unnest([0.0025, 0.005, 0.01, 0.02, 0.04]::DOUBLE[]) AS size
    FROM readings
)
GROUP BY 1, 2, 3
