SELECT poll_id, page_id, page_offset + record_index AS record_no, id_veiculo,
    CASE WHEN regexp_full_match(r.timestamp_posicao, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            AND r.timestamp_posicao >= '0001'
        THEN try_strptime(r.timestamp_posicao, '%Y-%m-%d %H:%M:%S') END AS timestamp_posicao,
    latitude, longitude, velocidade, direcao, id_linha, nome_linha
FROM api_records r
WHERE page_id IN (
    SELECT DISTINCT ON (poll_id, page_offset) page_id FROM requests WHERE good
    ORDER BY fetched_at DESC, page_id DESC
)
