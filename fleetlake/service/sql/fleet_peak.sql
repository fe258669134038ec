WITH periods AS (
    SELECT id_linha, data_posicao, timestamp_posicao AS from_at, least(
        timestamp_posicao + INTERVAL 300 SECOND, timestamp_posicao::DATE + INTERVAL 1 DAY,
        lead(timestamp_posicao) OVER (PARTITION BY id_linha, id_veiculo ORDER BY timestamp_posicao)
    ) AS until_at
    FROM readings
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY id_linha, data_posicao ORDER BY instant) AS vehicles
    FROM (
        SELECT id_linha, data_posicao, from_at AS instant, 1 AS change, date_diff('second', from_at, until_at) AS s
        FROM periods
        UNION ALL SELECT id_linha, data_posicao, until_at, -1, 0 FROM periods
    )
)
SELECT id_linha, data_posicao, max(vehicles)::BIGINT AS peak_vehicles,
    first(instant ORDER BY vehicles DESC, instant) AS peak_at, sum(s)::BIGINT AS service_s
FROM levels GROUP BY ALL
