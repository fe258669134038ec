WITH fields AS (
    SELECT page_id, fetched_at, record, declared,
        unnest(list_distinct(json_keys(record) || declared)) AS field_name
    FROM (
        SELECT *, [
            'id_veiculo', 'timestamp_posicao', 'latitude', 'longitude', 'velocidade', 'direcao',
            'id_linha', 'nome_linha'
        ] AS declared
        FROM api_records
    )
)
SELECT CAST(fetched_at AS DATE) AS fetch_date, field_name,
    CASE coalesce(json_type(record, '/' || field_name), 'MISSING')
        WHEN 'MISSING' THEN 'missing' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS json_type,
    list_contains(declared, field_name) AS is_declared, count(*) AS records, count(DISTINCT page_id) AS page_count
FROM fields GROUP BY ALL
