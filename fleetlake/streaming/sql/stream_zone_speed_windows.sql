SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, cell_lat, cell_lon, count(*) AS reports,
    avg(velocidade) AS mean_speed, min(velocidade) AS min_speed, max(velocidade) AS max_speed
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp_posicao) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM readings
)
GROUP BY ALL
