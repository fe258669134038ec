WITH gaps AS (
    SELECT *, date_diff(
        'second', lag(timestamp_posicao) OVER (PARTITION BY id_veiculo ORDER BY timestamp_posicao),
        timestamp_posicao
    ) AS gap_s
    FROM valid
),
numbered AS (
    SELECT *, count(*) FILTER (gap_s > 600) OVER (PARTITION BY id_veiculo ORDER BY timestamp_posicao) AS duty
    FROM gaps
)
SELECT id_veiculo, min(timestamp_posicao) AS started_at, max(timestamp_posicao) AS ended_at,
    count(*) AS reports, max(velocidade) AS top_speed
FROM numbered GROUP BY id_veiculo, duty
