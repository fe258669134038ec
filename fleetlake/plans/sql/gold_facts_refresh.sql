WITH steps AS (
    SELECT *, date_diff('second', lag(timestamp_posicao) OVER w, timestamp_posicao) AS gap_s,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(latitude - lag(latitude) OVER w) / 2), 2)
            + cos(radians(lag(latitude) OVER w)) * cos(radians(latitude))
                * pow(sin(radians(longitude - lag(longitude) OVER w) / 2), 2)
        )) AS step_m
    FROM (SELECT *, strftime(timestamp_posicao, '%Y-%m-%d') AS data_posicao FROM merged)
    WINDOW w AS (PARTITION BY id_veiculo, data_posicao ORDER BY timestamp_posicao)
),
observed AS (
    SELECT DISTINCT ON (call_id) call_id, date_diff('second', planned_at, timestamp_posicao) AS delay_s
    FROM calls JOIN bus_stops s USING (stop_id) JOIN merged p USING (id_veiculo)
    WHERE abs(delay_s) <= 1800 AND 2 * 6371000 * asin(sqrt(
        pow(sin(radians(p.latitude - s.latitude) / 2), 2)
        + cos(radians(s.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - s.longitude) / 2), 2)
    )) <= 150
    ORDER BY abs(delay_s), delay_s
),
streaks AS (
    SELECT id_veiculo, data_posicao, streak, count(*) AS active, count(*) FILTER (moved) AS moving
    FROM (
        SELECT *, h - row_number() OVER (PARTITION BY id_veiculo, data_posicao ORDER BY h) AS streak
        FROM (
            SELECT id_veiculo, data_posicao, hour(timestamp_posicao) AS h, bool_or(velocidade > 0) AS moved
            FROM steps GROUP BY ALL
        )
    )
    GROUP BY ALL
)
SELECT 'lead_time_fact' AS fact_name, id_veiculo, id_linha, data_posicao, count(*) AS positions,
    min(timestamp_posicao) AS first_at, max(timestamp_posicao) AS last_at,
    date_diff('second', first_at, last_at) AS lead_time_s
FROM steps GROUP BY id_veiculo, id_linha, data_posicao
UNION ALL BY NAME
SELECT 'punctuality_fact' AS fact_name, id_veiculo, id_linha, strftime(planned_at, '%Y-%m-%d') AS data_posicao,
    count(*) AS planned_calls, count(delay_s) AS observed_calls, count(*) FILTER (delay_s < -60) AS early_calls,
    count(*) FILTER (delay_s BETWEEN -60 AND 300) AS on_time_calls, count(*) FILTER (delay_s > 300) AS late_calls,
    avg(delay_s) AS mean_delay_s
FROM calls LEFT JOIN observed USING (call_id) GROUP BY id_veiculo, id_linha, data_posicao
UNION ALL BY NAME
SELECT 'vehicle_daily_distance' AS fact_name, id_veiculo, data_posicao, count(*) AS positions,
    coalesce(sum(step_m), 0) / 1000 AS distance_km,
    coalesce(sum(step_m) FILTER (gap_s <= 300 AND 3.6 * step_m / gap_s <= 100), 0) / 1000 AS plausible_km
FROM steps GROUP BY id_veiculo, data_posicao
UNION ALL BY NAME
SELECT 'vehicle_activity_hours' AS fact_name, id_veiculo, data_posicao, sum(active)::BIGINT AS active_hours,
    sum(moving)::BIGINT AS moving_hours, max(active) AS longest_streak_hours
FROM streaks GROUP BY id_veiculo, data_posicao
