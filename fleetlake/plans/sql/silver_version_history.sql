WITH deliveries AS (
    SELECT DISTINCT ON (id_veiculo, timestamp_posicao, data_ingestao) *,
        struct_pack(latitude, longitude, velocidade, direcao, id_linha, nome_linha) AS content
    FROM valid
    ORDER BY latitude DESC, longitude DESC, velocidade DESC,
        direcao DESC NULLS LAST, id_linha DESC NULLS LAST, nome_linha DESC NULLS LAST
),
openings AS (
    SELECT * FROM deliveries
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY id_veiculo, timestamp_posicao ORDER BY data_ingestao NULLS FIRST
    )
)
SELECT id_veiculo, timestamp_posicao, CAST(row_number() OVER by_delivery AS INTEGER) AS version_no,
    latitude, longitude, velocidade, direcao, id_linha, nome_linha,
    data_ingestao AS valid_from, lead(data_ingestao) OVER by_delivery AS valid_to
FROM openings
WINDOW by_delivery AS (PARTITION BY id_veiculo, timestamp_posicao ORDER BY data_ingestao NULLS FIRST)
