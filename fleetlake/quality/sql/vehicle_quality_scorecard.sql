SELECT *, rank() OVER (ORDER BY reject_share DESC) AS reject_rank
FROM (
    SELECT id_veiculo, count(*) AS reports, count(*) FILTER (route = 'incomplete') AS incomplete_rows,
        count(*) FILTER (route = 'off_grid') AS off_grid_rows,
        count(*) FILTER (route = 'null_speed') AS null_speed_rows,
        count(*) FILTER (route = 'speed_outlier') AS speed_outlier_rows,
        count(*) FILTER (route = 'valid') - count(DISTINCT timestamp_posicao) FILTER (route = 'valid')
            AS duplicate_rows,
        count(*) FILTER (route <> 'valid') / count(*) AS reject_share
    FROM routed GROUP BY id_veiculo
)
