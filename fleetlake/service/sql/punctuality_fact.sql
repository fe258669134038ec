SELECT id_veiculo, id_linha, CAST(planned_at AS DATE) AS service_day, count(*) AS planned_calls,
    count(delay_s) AS observed_calls, count(*) FILTER (delay_s < -60) AS early_calls,
    count(*) FILTER (delay_s BETWEEN -60 AND 300) AS on_time_calls,
    count(*) FILTER (delay_s > 300) AS late_calls, avg(delay_s) AS mean_delay_s
FROM delays GROUP BY ALL
