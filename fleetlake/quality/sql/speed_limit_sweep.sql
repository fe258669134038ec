WITH limits AS (SELECT unnest([60, 80, 100, 120, 150]) AS max_speed),
judged AS (
    SELECT max_speed, velocidade, velocidade <= max_speed AS passes,
        row_number() OVER (
            PARTITION BY max_speed, velocidade <= max_speed, id_veiculo, timestamp_posicao
            ORDER BY data_ingestao DESC NULLS LAST, latitude DESC, longitude DESC, velocidade DESC
        ) AS place
    FROM limits LEFT JOIN routed ON route IN ('valid', 'speed_outlier')
)
SELECT max_speed, count(*) FILTER (passes) AS valid_rows, count(*) FILTER (NOT passes) AS outlier_rows,
    count(*) FILTER (passes AND place = 1) AS silver_rows,
    avg(velocidade) FILTER (passes AND place = 1) AS mean_speed
FROM judged GROUP BY max_speed
