WITH daily AS (
    SELECT id_linha, data_posicao, data_posicao::DATE AS day, count(*) AS n, sum(velocidade) AS total
    FROM readings GROUP BY ALL
)
SELECT a.id_linha, a.data_posicao, a.n AS reports, a.total / a.n AS mean_speed,
    sum(b.total) / sum(b.n) AS mean_speed_7d, count(*) AS days_in_window, c.total / c.n AS week_ago_speed
FROM daily a
JOIN daily b ON a.id_linha IS NOT DISTINCT FROM b.id_linha AND a.day - b.day BETWEEN 0 AND 6
LEFT JOIN daily c ON a.id_linha IS NOT DISTINCT FROM c.id_linha AND a.day - 7 = c.day
GROUP BY ALL
