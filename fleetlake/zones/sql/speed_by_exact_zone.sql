SELECT exact_lat AS cell_lat, exact_lon AS cell_lon,
    round(sum(millionths) / (count(*) * 10000)) / 100 AS velocidade_media, count(*) AS total_registros,
    count(*) FILTER (r.cell_lat <> exact_lat OR r.cell_lon <> exact_lon) AS misplaced_rows
FROM (
    SELECT *, floor(latitude::VARCHAR::DECIMAL(12, 6) * 100)::BIGINT AS exact_lat,
        floor(longitude::VARCHAR::DECIMAL(12, 6) * 100)::BIGINT AS exact_lon
    FROM readings
) r
GROUP BY exact_lat, exact_lon
