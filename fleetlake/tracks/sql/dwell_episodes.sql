WITH numbered AS (
    SELECT *, count(*) FILTER (gap_s > 300 OR previous_speed NOT BETWEEN 0 AND 3)
        OVER (PARTITION BY id_veiculo ORDER BY timestamp_posicao) AS episode
    FROM track WHERE velocidade BETWEEN 0 AND 3
)
SELECT id_veiculo, min(timestamp_posicao) AS started_at, max(timestamp_posicao) AS ended_at,
    date_diff('second', started_at, ended_at) AS duration_s, count(*) AS positions,
    avg(latitude) AS latitude, avg(longitude) AS longitude, first(id_linha ORDER BY timestamp_posicao) AS id_linha
FROM numbered GROUP BY id_veiculo, episode HAVING duration_s >= 120
