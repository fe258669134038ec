WITH turns AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY route, id_veiculo, timestamp_posicao ORDER BY data_particao NULLS FIRST
    ) AS turn
    FROM routed
),
dates AS (
    SELECT data_particao, count(*) AS rows_read, count(*) FILTER (route = 'valid') AS rows_valid,
        count(DISTINCT (id_veiculo, timestamp_posicao)) FILTER (route = 'valid' AND turn = 1) AS keys_inserted,
        count(DISTINCT (id_veiculo, timestamp_posicao)) FILTER (route = 'valid' AND turn > 1) AS keys_replaced
    FROM turns GROUP BY data_particao
)
SELECT *, CAST(sum(keys_inserted) OVER (ORDER BY data_particao NULLS FIRST) AS BIGINT) AS silver_rows
FROM dates
