WITH buses AS (
    SELECT DISTINCT ON (id_veiculo, minute_at) *, date_trunc('minute', timestamp_posicao) AS minute_at
    FROM track ORDER BY timestamp_posicao DESC
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM buses b
        WHERE b.id_linha = a.id_linha AND b.minute_at = a.minute_at AND b.id_veiculo <> a.id_veiculo
            AND a.direcao BETWEEN 0 AND 360 AND b.direcao BETWEEN 0 AND 360
            AND least(abs(a.direcao - b.direcao), 360 - abs(a.direcao - b.direcao)) < 90
            AND 2 * 6371000 * asin(sqrt(
                pow(sin(radians(a.latitude - b.latitude) / 2), 2)
                + cos(radians(b.latitude)) * cos(radians(a.latitude))
                    * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
            )) <= 300
    ) AS bunched
    FROM buses a WHERE id_linha IS NOT NULL
)
SELECT id_linha, data_posicao, count(*) AS vehicle_minutes, count(*) FILTER (bunched) AS bunched_minutes,
    count(DISTINCT id_veiculo) FILTER (bunched) AS bunched_vehicles
FROM judged GROUP BY ALL
