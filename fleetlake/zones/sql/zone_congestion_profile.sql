WITH zones AS (
    SELECT cell_lat, cell_lon,
        list(velocidade ORDER BY velocidade)[(count(*) * 85 + 99) // 100] AS free_flow_speed
    FROM readings GROUP BY cell_lat, cell_lon
),
hours AS (
    SELECT cell_lat, cell_lon,
        CASE WHEN isodow(timestamp_posicao) > 5 THEN 'weekend' ELSE 'weekday' END AS day_type,
        hour(timestamp_posicao)::INTEGER AS hour_of_day, count(*) AS reports, avg(velocidade) AS mean_speed
    FROM readings GROUP BY ALL
)
SELECT *, CASE WHEN free_flow_speed > 0 THEN mean_speed / free_flow_speed END AS speed_ratio
FROM hours JOIN zones USING (cell_lat, cell_lon)
