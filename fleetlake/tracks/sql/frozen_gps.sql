WITH numbered AS (
    SELECT *, count(*) FILTER (gap_s > 300 OR latitude <> previous_lat OR longitude <> previous_lon)
        OVER (PARTITION BY id_veiculo ORDER BY timestamp_posicao) AS stretch
    FROM track
)
SELECT id_veiculo, min(timestamp_posicao) AS started_at, max(timestamp_posicao) AS ended_at,
    count(*) AS positions, latitude, longitude, max(velocidade) AS top_speed
FROM numbered GROUP BY id_veiculo, stretch, latitude, longitude HAVING positions >= 4 AND top_speed > 5
