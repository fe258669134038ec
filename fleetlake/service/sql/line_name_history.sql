WITH daily AS (
    SELECT DISTINCT ON (id_linha, day) id_linha, timestamp_posicao::DATE AS day, nome_linha, count(*) AS n
    FROM history WHERE id_linha IS NOT NULL AND nome_linha IS NOT NULL
    GROUP BY id_linha, day, nome_linha ORDER BY n DESC, nome_linha
),
numbered AS (
    SELECT *, day = max(day) OVER (PARTITION BY id_linha) AS is_last,
        row_number() OVER (PARTITION BY id_linha ORDER BY day)
            - row_number() OVER (PARTITION BY id_linha, nome_linha ORDER BY day) AS stretch
    FROM daily
)
SELECT id_linha, min(day) AS first_day, max(day) AS last_day, nome_linha, count(*) AS observed_days,
    bool_or(is_last) AS is_current
FROM numbered GROUP BY id_linha, nome_linha, stretch
