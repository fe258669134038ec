WITH delivered AS (
    SELECT id_linha, count(*) AS raw_rows, avg(velocidade) FILTER (velocidade::VARCHAR NOT LIKE '%nan') AS raw_mean
    FROM routed GROUP BY id_linha
),
trusted AS (SELECT id_linha, count(*) AS n, avg(velocidade) AS trusted_mean FROM latest_valid GROUP BY id_linha)
SELECT delivered.*, coalesce(n, 0) AS trusted_rows, trusted_mean
FROM delivered LEFT JOIN trusted ON delivered.id_linha IS NOT DISTINCT FROM trusted.id_linha
