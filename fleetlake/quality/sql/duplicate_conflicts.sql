WITH deliveries AS (
    SELECT *, struct_pack(latitude, longitude, velocidade, direcao, id_linha, nome_linha) AS content,
        rank() OVER (PARTITION BY id_veiculo, timestamp_posicao ORDER BY data_ingestao DESC NULLS LAST) AS age
    FROM clean
)
SELECT id_veiculo, timestamp_posicao, count(*) AS deliveries, count(DISTINCT content) AS variants,
    CASE WHEN variants = 1 THEN 'copy'
        WHEN count(DISTINCT content) FILTER (age = 1) > 1 THEN 'ambiguous' ELSE 'corrected' END AS kind,
    min(data_ingestao) AS first_ingested, max(data_ingestao) AS last_ingested
FROM deliveries GROUP BY id_veiculo, timestamp_posicao HAVING count(*) > 1
