WITH moves AS (
    SELECT *, lag(stop_id) OVER in_order AS from_stop_id, CAST(timestamp_posicao AS DATE) AS service_day
    FROM at_stops
    WINDOW in_order AS (PARTITION BY id_veiculo ORDER BY timestamp_posicao)
    QUALIFY from_stop_id <> stop_id AND lag(id_linha) OVER in_order = id_linha
        AND date_diff('second', lag(timestamp_posicao) OVER in_order, timestamp_posicao) <= 600
)
SELECT id_linha, from_stop_id, stop_id, service_day, count(*) AS passages,
    avg(headway) AS mean_headway_s, min(headway) AS min_headway_s, max(headway) AS max_headway_s
FROM (
    SELECT *, date_diff('second', lag(timestamp_posicao) OVER (
        PARTITION BY id_linha, from_stop_id, stop_id, service_day ORDER BY timestamp_posicao
    ), timestamp_posicao) AS headway
    FROM moves
)
GROUP BY ALL HAVING count(*) > 1
