WITH winners AS (
    SELECT DISTINCT ON (id_veiculo, timestamp_posicao) * FROM routed WHERE route <> 'incomplete'
    ORDER BY data_ingestao DESC NULLS LAST, latitude DESC, longitude DESC
),
numbered AS (
    SELECT *, count(*) FILTER (route <> 'off_grid') OVER in_order AS excursion,
        lead(timestamp_posicao) OVER in_order AS next_at
    FROM winners
    WINDOW in_order AS (PARTITION BY id_veiculo ORDER BY timestamp_posicao)
)
SELECT id_veiculo, min(timestamp_posicao) AS started_at, max(timestamp_posicao) AS ended_at,
    count(*) AS positions, count(*) FILTER (latitude = 0 AND longitude = 0) AS zero_positions,
    last(next_at ORDER BY timestamp_posicao) AS returned_at
FROM numbered WHERE route = 'off_grid' GROUP BY id_veiculo, excursion
