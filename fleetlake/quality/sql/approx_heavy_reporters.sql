SELECT id_veiculo, count(*) AS approx_reports, CAST(sum(count(*)) OVER () AS BIGINT) AS total_reports
FROM bronze_positions WHERE id_veiculo IS NOT NULL
GROUP BY id_veiculo
QUALIFY approx_reports * 1000 >= total_reports
