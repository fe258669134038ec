WITH fixes AS (
    SELECT DISTINCT ON (id_veiculo, timestamp_posicao) *,
        {'second': epoch(timestamp_posicao), 'lat': latitude, 'lon': longitude, 'kmh': velocidade} AS fix
    FROM routed WHERE route NOT IN ('incomplete', 'off_grid')
    ORDER BY route = 'speed_outlier' DESC, data_ingestao DESC NULLS LAST, latitude DESC, longitude DESC,
        velocidade DESC NULLS LAST
),
neighbours AS (
    SELECT *, CASE WHEN fix.second - lag(fix.second) OVER w <= 300 THEN lag(fix) OVER w END AS earlier,
        CASE WHEN lead(fix.second) OVER w - fix.second <= 300 THEN lead(fix) OVER w END AS later
    FROM fixes WINDOW w AS (PARTITION BY id_veiculo ORDER BY timestamp_posicao)
),
-- The speeds into the fix, out of it, and straight past it.
speeds AS (
    SELECT *, [
        3.6 * 2 * 6371000 * asin(sqrt(
            pow(sin(radians(ends[2].lat - ends[1].lat) / 2), 2)
            + cos(radians(ends[1].lat)) * cos(radians(ends[2].lat)) * pow(sin(radians(ends[2].lon - ends[1].lon) / 2), 2)
        )) / (ends[2].second - ends[1].second)
        FOR ends IN [[earlier, fix], [fix, later], [earlier, later]]
    ] AS kmh
    FROM neighbours WHERE route = 'speed_outlier'
)
SELECT id_veiculo, timestamp_posicao, velocidade, least(kmh[1], kmh[2]) AS track_kmh,
    CASE
        WHEN len([v FOR v IN kmh IF v BETWEEN 0.75 * velocidade AND 1.25 * velocidade]) = 3
            AND earlier.kmh >= velocidade / 2 AND later.kmh >= velocidade / 2 THEN 'track_agrees'
        WHEN track_kmh <= 100 AND track_kmh < 0.75 * velocidade THEN 'sensor_glitch'
        ELSE 'unknown'
    END AS verdict
FROM speeds
