SELECT id_veiculo, timestamp_posicao,
    CASE WHEN b.id_veiculo IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    CASE WHEN b.id_veiculo IS NOT NULL THEN concat_ws(',',
        CASE WHEN a.latitude IS DISTINCT FROM b.latitude THEN 'latitude' END,
        CASE WHEN a.longitude IS DISTINCT FROM b.longitude THEN 'longitude' END,
        CASE WHEN a.velocidade IS DISTINCT FROM b.velocidade THEN 'velocidade' END,
        CASE WHEN a.direcao IS DISTINCT FROM b.direcao THEN 'direcao' END,
        CASE WHEN a.id_linha IS DISTINCT FROM b.id_linha THEN 'id_linha' END,
        CASE WHEN a.nome_linha IS DISTINCT FROM b.nome_linha THEN 'nome_linha' END
    ) END AS changed_columns,
    b.velocidade AS old_velocidade, a.velocidade AS new_velocidade, a.data_ingestao
FROM merged a LEFT JOIN latest_history b USING (id_veiculo, timestamp_posicao)
WHERE changed_columns IS DISTINCT FROM ''
