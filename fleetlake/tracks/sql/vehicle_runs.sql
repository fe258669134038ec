WITH marked AS (
    SELECT *, gap_s IS NULL OR gap_s > 600 OR id_linha IS DISTINCT FROM previous_line AS opens FROM track
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id_veiculo ORDER BY timestamp_posicao) AS run_no
    FROM marked
)
SELECT id_veiculo, run_no, id_linha, min(timestamp_posicao) AS started_at, max(timestamp_posicao) AS ended_at,
    count(*) AS positions, coalesce(sum(step_m) FILTER (NOT opens), 0) / 1000 AS distance_km,
    avg(velocidade) AS mean_speed
FROM numbered GROUP BY ALL
