WITH visits AS (
    SELECT * FROM at_stops
    WINDOW by_position AS (PARTITION BY id_veiculo ORDER BY timestamp_posicao)
    QUALIFY lag(stop_id) OVER by_position IS DISTINCT FROM stop_id OR lag(id_linha) OVER by_position <> id_linha
        OR date_diff('second', lag(timestamp_posicao) OVER by_position, timestamp_posicao) > 600
),
legs AS (
    SELECT id_linha, lag(stop_id) OVER by_visit AS from_stop_id, stop_id AS to_stop_id,
        date_diff('second', lag(timestamp_posicao) OVER by_visit, timestamp_posicao) AS took
    FROM visits
    WINDOW by_visit AS (PARTITION BY id_veiculo ORDER BY timestamp_posicao)
    QUALIFY from_stop_id <> to_stop_id AND lag(id_linha) OVER by_visit = id_linha AND took <= 1800
)
SELECT id_linha, from_stop_id, to_stop_id, count(*) AS traversals,
    list(took ORDER BY took)[(count(*) + 1) // 2] AS median_s,
    list(took ORDER BY took)[(count(*) * 9 + 9) // 10] AS p90_s
FROM legs GROUP BY id_linha, from_stop_id, to_stop_id
