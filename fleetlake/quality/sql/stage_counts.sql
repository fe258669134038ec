SELECT count(*) AS bronze_rows, count(*) FILTER (route <> 'incomplete') AS clean_rows,
    count(*) FILTER (route NOT IN ('incomplete', 'off_grid')) AS on_grid_rows,
    count(*) FILTER (route = 'off_grid') AS off_grid_rows,
    count(*) FILTER (route = 'null_speed') AS null_speed_rows,
    count(*) FILTER (route = 'speed_outlier') AS speed_outlier_rows,
    count(*) FILTER (route = 'valid') AS valid_rows,
    count(*) FILTER (route = 'valid') - (SELECT count(*) FROM latest_valid) AS duplicate_rows,
    (SELECT count(*) FROM latest_valid) AS silver_rows
FROM routed
