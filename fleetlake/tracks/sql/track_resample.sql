SELECT id_veiculo, timestamp_posicao AS minute_at, latitude, longitude, velocidade, id_linha,
    false AS interpolated
FROM track WHERE second(timestamp_posicao) = 0
UNION ALL
SELECT id_veiculo, minute_at, previous_lat + (latitude - previous_lat) * part,
    previous_lon + (longitude - previous_lon) * part, previous_speed + (velocidade - previous_speed) * part,
    previous_line, true
FROM (
    SELECT *, date_diff('second', previous_at, minute_at) / gap_s AS part
    FROM (
        SELECT *, unnest(range(
            date_trunc('minute', previous_at) + INTERVAL 1 MINUTE, timestamp_posicao, INTERVAL 1 MINUTE
        )) AS minute_at
        FROM track WHERE gap_s <= 300
    )
)
