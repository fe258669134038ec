SELECT id_veiculo, timestamp_posicao, CASE WHEN r.id_veiculo IS NULL THEN 'deleted' ELSE 'restored' END AS change_type,
    r.latitude, r.longitude, r.velocidade, r.direcao, r.id_linha, r.nome_linha, r.data_ingestao,
    w.data_ingestao AS withdrawn_ingestao
FROM latest_valid w LEFT JOIN (
    SELECT DISTINCT ON (id_veiculo, timestamp_posicao) * FROM valid
    WHERE data_ingestao::DATE IS DISTINCT FROM DATE '2025-03-20'
    ORDER BY data_ingestao DESC NULLS LAST, latitude DESC, longitude DESC, velocidade DESC,
        direcao DESC NULLS LAST, id_linha DESC NULLS LAST, nome_linha DESC NULLS LAST
) r USING (id_veiculo, timestamp_posicao)
WHERE w.data_ingestao::DATE = DATE '2025-03-20'
