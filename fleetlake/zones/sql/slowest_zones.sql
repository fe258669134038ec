WITH zones AS (
    SELECT data_posicao, cell_lat, cell_lon,
        round(sum(millionths) / (count(*) * 10000)) / 100 AS velocidade_media, count(*) AS total_registros,
        first(id_linha ORDER BY line_rows DESC, id_linha) AS main_line
    FROM (
        SELECT *, count(id_linha) OVER (PARTITION BY data_posicao, cell_lat, cell_lon, id_linha) AS line_rows
        FROM readings
    )
    GROUP BY ALL HAVING count(*) >= 10
)
SELECT data_posicao,
    row_number() OVER (PARTITION BY data_posicao ORDER BY velocidade_media, cell_lat, cell_lon)::INTEGER
        AS slow_rank,
    * EXCLUDE (data_posicao)
FROM zones QUALIFY slow_rank <= 10
