WITH lags AS (
    SELECT data_particao, date_diff('second', timestamp_posicao, date_trunc('second', data_ingestao)) AS lag_s
    FROM routed WHERE lag_s IS NOT NULL
)
SELECT data_particao, count(*) AS reports,
    list(lag_s ORDER BY lag_s)[(count(*) * 50 + 99) // 100] AS lag_p50_s,
    list(lag_s ORDER BY lag_s)[(count(*) * 95 + 99) // 100] AS lag_p95_s,
    list(lag_s ORDER BY lag_s)[(count(*) * 99 + 99) // 100] AS lag_p99_s,
    max(lag_s) AS lag_max_s,
    count(*) FILTER (lag_s > 600) AS late_reports, count(*) FILTER (lag_s < 0) AS future_reports
FROM lags GROUP BY data_particao
