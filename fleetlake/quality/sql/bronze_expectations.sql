WITH checked AS (
    SELECT data_particao, id_veiculo IS NULL AS vehicle_present, timestamp_posicao IS NULL AS time_parses,
        latitude IS NULL OR longitude IS NULL AS coordinates_present,
        NOT coordinates_present
            AND NOT (latitude BETWEEN -20.05 AND -19.75 AND longitude BETWEEN -44.05 AND -43.85) AS on_grid,
        velocidade IS NULL AS speed_present, coalesce(velocidade > 100, false) AS speed_limit,
        NOT vehicle_present AND NOT time_parses
            AND count(*) OVER (PARTITION BY id_veiculo, time_text) > 1 AS key_unique
    FROM routed
)
SELECT data_particao, rule_name, count(*) AS rows_checked, count(*) FILTER (fails) AS rows_failed,
    NOT bool_or(fails) AS passed
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (data_particao)) INTO NAME rule_name VALUE fails)
GROUP BY ALL
