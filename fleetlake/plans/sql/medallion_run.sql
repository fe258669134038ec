WITH complete AS (
    SELECT *, latitude BETWEEN -20.05 AND -19.75 AND longitude BETWEEN -44.05 AND -43.85 AS on_grid
    FROM api_records
    WHERE id_veiculo IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND regexp_full_match(timestamp_posicao, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND year(try_strptime(timestamp_posicao, '%Y-%m-%d %H:%M:%S')) > 0
),
trusted AS (
    SELECT DISTINCT ON (id_veiculo, timestamp_posicao) *, left(timestamp_posicao, 10) AS day
    FROM complete WHERE on_grid AND velocidade <= 100
    ORDER BY fetched_at DESC, latitude DESC, longitude DESC, velocidade DESC,
        direcao DESC NULLS LAST, id_linha DESC NULLS LAST, nome_linha DESC NULLS LAST
)
SELECT 'bronze' AS table_name, count(*) AS row_count, count(*) AS positions FROM api_records
UNION ALL SELECT 'quarantine', count(*), count(*) FROM complete WHERE NOT on_grid
UNION ALL SELECT 'speed_outliers', count(*), count(*) FROM complete WHERE on_grid AND velocidade > 100
UNION ALL SELECT 'silver', count(*), count(*) FROM trusted
UNION ALL SELECT 'speed_by_zone',
    count(DISTINCT (floor(latitude / 0.01::DOUBLE), floor(longitude / 0.01::DOUBLE))), count(*) FROM trusted
UNION ALL SELECT 'speed_by_line_day', count(DISTINCT (id_linha, nome_linha, day)), count(*) FROM trusted
UNION ALL SELECT 'vehicle_daily_stats', count(DISTINCT (id_veiculo, day)), count(*) FROM trusted
