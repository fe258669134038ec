WITH stored AS (SELECT timestamp_posicao::DATE AS day, count(*) AS n FROM history GROUP BY ALL),
versions AS (
    SELECT timestamp_posicao::DATE AS day, count(*) AS n FROM (SELECT DISTINCT * FROM history) GROUP BY ALL
),
winners AS (
    SELECT timestamp_posicao::DATE AS day, count(*) AS n,
        round(sum(velocidade::DECIMAL(18, 6)) * 1000000 / (count(*) * 10000)) / 100 AS velocidade_media
    FROM latest_history GROUP BY ALL
)
SELECT strftime(day, '%Y-%m-%d') AS data_posicao, stored.n AS rows_before, winners.n AS rows_after,
    stored.n - versions.n AS copies_removed, versions.n - winners.n AS versions_removed, velocidade_media
FROM stored JOIN versions USING (day) JOIN winners USING (day)
