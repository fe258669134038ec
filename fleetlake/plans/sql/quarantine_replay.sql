WITH winners AS (
    SELECT DISTINCT ON (id_veiculo, timestamp_posicao) *,
        bool_or(route = 'valid') OVER (PARTITION BY id_veiculo, timestamp_posicao) AS was_stored
    FROM routed
    WHERE route <> 'incomplete' AND NOT isnan(latitude + longitude + velocidade) AND velocidade <= 120
        AND latitude BETWEEN -20.10 AND -19.70 AND longitude BETWEEN -44.10 AND -43.80
    ORDER BY data_ingestao DESC NULLS LAST, latitude DESC, longitude DESC, velocidade DESC,
        direcao DESC NULLS LAST, id_linha DESC NULLS LAST, nome_linha DESC NULLS LAST
)
SELECT * EXCLUDE (time_text, data_particao, route, was_stored),
    CASE route WHEN 'off_grid' THEN 'quarantine' ELSE 'speed_outliers' END AS came_from,
    CASE WHEN was_stored THEN 'update' ELSE 'insert' END AS change_type
FROM winners WHERE route <> 'valid'
