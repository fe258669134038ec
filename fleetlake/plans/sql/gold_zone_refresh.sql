SELECT floor(latitude / 0.01::DOUBLE) * 0.01::DOUBLE AS zone_lat,
    floor(longitude / 0.01::DOUBLE) * 0.01::DOUBLE AS zone_lon,
    round(sum(velocidade::DECIMAL(18, 6)) * 1000000 / (count(*) * 10000)) / 100 AS velocidade_media,
    round(max(velocidade)::DECIMAL(18, 6), 2)::DOUBLE AS velocidade_max,
    round(min(velocidade)::DECIMAL(18, 6), 2)::DOUBLE AS velocidade_min, count(*) AS total_registros
FROM merged GROUP BY ALL
