WITH observed AS (
    SELECT *, epoch(planned_at) + delay_s AS observed_s
    FROM delays JOIN (SELECT trip_id, min(call_seq) AS first_seq, max(call_seq) AS last_seq FROM timetable GROUP BY ALL)
        USING (trip_id)
),
departures AS (SELECT * FROM observed WHERE call_seq < last_seq),
connections AS (
    SELECT DISTINCT ON (a.call_id, onward.id_linha) a.stop_id, a.id_linha AS from_line, onward.id_linha AS to_line,
        d.call_id AS departure, d.observed_s - a.observed_s AS real_gap_s
    FROM observed a
    JOIN (SELECT DISTINCT stop_id, id_linha FROM departures) onward
        ON onward.stop_id = a.stop_id AND onward.id_linha <> a.id_linha
    LEFT JOIN departures d ON d.stop_id = a.stop_id AND d.id_linha = onward.id_linha
        AND d.planned_at BETWEEN a.planned_at + INTERVAL 120 SECOND AND a.planned_at + INTERVAL 1800 SECOND
    WHERE a.call_seq > a.first_seq
    ORDER BY d.planned_at, d.call_id
)
SELECT stop_id, from_line, to_line, count(*) AS arrivals, count(departure) AS planned_connections,
    count(real_gap_s) AS observed_connections, count(*) FILTER (real_gap_s < 60) AS missed_connections
FROM connections GROUP BY ALL
