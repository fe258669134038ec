SELECT data_particao, strftime(timestamp_posicao, '%Y-%m-%d') AS data_posicao, count(*) AS row_count,
    count(DISTINCT id_veiculo) AS vehicles,
    min(data_ingestao) AS first_ingested, max(data_ingestao) AS last_ingested
FROM routed GROUP BY ALL
