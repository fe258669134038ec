WITH hours AS (
    SELECT id_veiculo, data_posicao, hour(timestamp_posicao) AS h, bool_or(velocidade > 0) AS moved
    FROM readings GROUP BY ALL
),
streaks AS (
    SELECT id_veiculo, data_posicao, streak, count(*) AS active, count(*) FILTER (moved) AS moving
    FROM (SELECT *, h - row_number() OVER (PARTITION BY id_veiculo, data_posicao ORDER BY h) AS streak FROM hours)
    GROUP BY ALL
)
SELECT id_veiculo, data_posicao, sum(active)::BIGINT AS active_hours, sum(moving)::BIGINT AS moving_hours,
    max(active) AS longest_streak_hours
FROM streaks GROUP BY ALL
