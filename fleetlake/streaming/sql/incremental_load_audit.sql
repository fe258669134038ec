SELECT counts.*, off_grid_rows AS stored_quarantine, speed_outlier_rows AS stored_outliers,
    coalesce(winners, 0) AS stored_silver, valid_rows - stored_silver AS duplicate_rows
FROM (
    SELECT data_particao, count(*) AS bronze_rows, count(*) FILTER (route = 'incomplete') AS incomplete_rows,
        count(*) FILTER (route = 'off_grid') AS off_grid_rows, count(*) FILTER (route = 'null_speed') AS null_speed_rows,
        count(*) FILTER (route = 'speed_outlier') AS speed_outlier_rows, count(*) FILTER (route = 'valid') AS valid_rows
    FROM routed GROUP BY data_particao
) counts
LEFT JOIN (SELECT data_ingestao::DATE AS won_on, count(*) AS winners FROM latest_valid GROUP BY won_on)
    ON data_particao IS NOT DISTINCT FROM won_on
