SELECT gold_table, zone_lat, zone_lon, id_linha, nome_linha, id_veiculo, data_posicao,
    round(total / (total_registros * 10000)) / 100 AS velocidade_media,
    round(highest / 10000) / 100 AS velocidade_max, round(lowest / 10000) / 100 AS velocidade_min,
    total_registros, total_veiculos, total_linhas
FROM (
    SELECT 'speed_by_zone' AS gold_table,
        cell_lat * 0.01::DOUBLE AS zone_lat, cell_lon * 0.01::DOUBLE AS zone_lon,
        sum(millionths) AS total, count(*) AS total_registros,
        max(millionths) AS highest, min(millionths) AS lowest
    FROM readings GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'speed_by_line_day' AS gold_table, id_linha, nome_linha, data_posicao,
        sum(millionths) AS total, count(*) AS total_registros, count(DISTINCT id_veiculo) AS total_veiculos
    FROM readings GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'vehicle_daily_stats' AS gold_table, id_veiculo, data_posicao,
        sum(millionths) AS total, count(*) AS total_registros,
        count(DISTINCT id_linha) AS total_linhas, max(millionths) AS highest
    FROM readings GROUP BY ALL
)
