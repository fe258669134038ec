WITH segments AS (
    SELECT id_linha, longitude * 104550 AS x0, latitude * 111195 AS y0,
        lead(longitude * 104550) OVER along_line - x0 AS dx, lead(latitude * 111195) OVER along_line - y0 AS dy
    FROM line_stops JOIN bus_stops USING (stop_id)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    WINDOW along_line AS (PARTITION BY id_linha ORDER BY stop_seq)
    QUALIFY dx IS NOT NULL
),
offsets AS (
    SELECT id_veiculo, id_linha, data_posicao, timestamp_posicao,
        min(sqrt(pow(px - part * dx, 2) + pow(py - part * dy, 2))) AS metres
    FROM (
        SELECT *, longitude * 104550 - x0 AS px, latitude * 111195 - y0 AS py,
            CASE WHEN dx = 0 AND dy = 0 THEN 0
                ELSE least(1, greatest(0, (px * dx + py * dy) / (dx * dx + dy * dy))) END AS part
        FROM track JOIN segments USING (id_linha)
    )
    GROUP BY ALL
)
SELECT id_veiculo, id_linha, data_posicao, count(*) AS positions,
    count(*) FILTER (metres > 150) AS off_route_positions, max(metres) AS max_offset_m
FROM offsets GROUP BY ALL
