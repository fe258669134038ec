SELECT time_bucket(INTERVAL 15 MINUTE, data_ingestao) AS window_start, id_linha, count(*) AS reports,
    count(*) FILTER (route <> 'valid') AS rejected, rejected / reports AS reject_share
FROM routed WHERE data_ingestao IS NOT NULL
GROUP BY 1, 2 HAVING reports >= 20 AND 10 * rejected > reports
