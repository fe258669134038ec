SELECT data_particao,
    CASE
        -- As text, because DuckDB concludes from Parquet statistics, which leave NaN out, that isnan is false.
        WHEN concat(latitude, longitude) LIKE '%nan%' OR (latitude = 0 AND longitude = 0) THEN 'no_fix'
        WHEN latitude BETWEEN -20.10 AND -19.70 AND longitude BETWEEN -44.10 AND -43.80 THEN 'near_box'
        WHEN longitude BETWEEN -20.05 AND -19.75 AND latitude BETWEEN -44.05 AND -43.85 THEN 'swapped'
        WHEN abs(latitude) BETWEEN 19.75 AND 20.05 AND abs(longitude) BETWEEN 43.85 AND 44.05 THEN 'wrong_sign'
        ELSE 'far_off'
    END AS cause,
    count(*) AS reports, count(DISTINCT id_veiculo) AS vehicles
FROM routed WHERE route = 'off_grid' GROUP BY ALL
