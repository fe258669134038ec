WITH hours AS (
    SELECT cell_lat, cell_lon, date_trunc('hour', timestamp_posicao) AS hour_start, count(*) AS reports,
        list(velocidade ORDER BY velocidade)[(count(*) + 1) // 2] AS median_speed
    FROM readings GROUP BY 1, 2, 3 HAVING count(*) >= 5
),
zones AS (
    SELECT cell_lat, cell_lon, list(median_speed ORDER BY median_speed)[(count(*) + 1) // 2] AS usual_speed
    FROM hours GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT * FROM hours JOIN zones USING (cell_lat, cell_lon) WHERE median_speed < usual_speed / 2
