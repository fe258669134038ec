SELECT *
FROM (SELECT DISTINCT ON (id_veiculo) * FROM latest_valid ORDER BY timestamp_posicao DESC)
JOIN (SELECT id_veiculo, count(*) AS valid_reports FROM valid GROUP BY id_veiculo) USING (id_veiculo)
