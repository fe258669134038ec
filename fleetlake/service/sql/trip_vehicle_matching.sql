WITH counted AS (
    SELECT * FROM calls JOIN bus_stops USING (stop_id)
    WHERE latitude BETWEEN -20.05 AND -19.75 AND longitude BETWEEN -44.05 AND -43.85
),
trips AS (
    SELECT trip_id, first(id_veiculo ORDER BY call_seq) AS rostered_vehicle, count(*) AS planned_calls,
        min(planned_at) AS starts_at, max(planned_at) AS ends_at
    FROM counted GROUP BY trip_id
),
served AS (
    SELECT DISTINCT ON (call_id, p.id_veiculo) trip_id, call_seq, p.id_veiculo AS vehicle, timestamp_posicao,
        abs(date_diff('second', planned_at, timestamp_posicao)) AS off_s
    FROM counted c JOIN history p USING (id_linha)
    WHERE timestamp_posicao BETWEEN planned_at - INTERVAL 900 SECOND AND planned_at + INTERVAL 900 SECOND
        AND 2 * 6371000 * asin(sqrt(
            pow(sin(radians(p.latitude - c.latitude) / 2), 2)
            + cos(radians(c.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - c.longitude) / 2), 2)
        )) <= 150
    ORDER BY off_s, timestamp_posicao
),
fits AS (
    SELECT trip_id, rostered_vehicle, starts_at, ends_at, vehicle, count(*) AS served_calls,
        sum(off_s)::BIGINT AS deviation_s
    FROM served JOIN trips USING (trip_id)
    GROUP BY trip_id, rostered_vehicle, starts_at, ends_at, vehicle, planned_calls
    HAVING 3 * count(*) >= 2 * planned_calls
        AND arg_max(timestamp_posicao, call_seq) > arg_min(timestamp_posicao, call_seq)
),
rostered AS (SELECT *, 'rostered' AS status FROM fits WHERE vehicle = rostered_vehicle),
substituted AS (
    SELECT DISTINCT ON (trip_id) *, 'substituted' AS status FROM fits f
    WHERE trip_id NOT IN (SELECT trip_id FROM rostered) AND NOT EXISTS (
        SELECT 1 FROM rostered r WHERE r.vehicle = f.vehicle AND r.starts_at < f.ends_at AND f.starts_at < r.ends_at
    )
    ORDER BY served_calls DESC, deviation_s, vehicle
)
SELECT trip_id, trips.rostered_vehicle, coalesce(status, 'unmatched') AS status, vehicle AS matched_vehicle,
    served_calls, deviation_s
FROM trips LEFT JOIN (SELECT * FROM rostered UNION ALL SELECT * FROM substituted) USING (trip_id)
