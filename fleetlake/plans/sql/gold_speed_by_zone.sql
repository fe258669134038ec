SELECT cell_lat * 0.01::DOUBLE AS zone_lat, cell_lon * 0.01::DOUBLE AS zone_lon,
    round(sum(millionths) / (count(*) * 10000)) / 100 AS velocidade_media,
    round(max(millionths) / 10000) / 100 AS velocidade_max,
    round(min(millionths) / 10000) / 100 AS velocidade_min, count(*) AS total_registros
FROM readings GROUP BY ALL
