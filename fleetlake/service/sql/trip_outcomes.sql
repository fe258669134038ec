SELECT trip_id, id_linha, id_veiculo, planned_start, planned_calls, unobservable_calls, observed_calls,
    CASE
        WHEN observed_calls > 1 AND start_delay_s IS NOT NULL AND end_delay_s IS NOT NULL THEN 'completed'
        WHEN start_delay_s IS NOT NULL AND end_delay_s IS NULL THEN 'cut_short'
        WHEN observed_calls > 0 THEN 'partly_seen'
        WHEN id_veiculo IS NULL THEN 'unassigned'
        WHEN unobservable_calls = planned_calls THEN 'unobservable'
        ELSE 'not_seen'
    END AS outcome,
    planned_run_s, CASE WHEN observed_calls > 1 THEN planned_run_s + end_delay_s - start_delay_s END AS actual_run_s
FROM (
    SELECT trip_id, first(id_linha ORDER BY call_seq) AS id_linha, first(id_veiculo ORDER BY call_seq) AS id_veiculo,
        first(planned_at ORDER BY call_seq) AS planned_start, count(*) AS planned_calls,
        count(*) FILTER (NOT observable) AS unobservable_calls, count(delay_s) FILTER (observable) AS observed_calls,
        first(delay_s ORDER BY call_seq) FILTER (observable) AS start_delay_s,
        last(delay_s ORDER BY call_seq) FILTER (observable) AS end_delay_s,
        date_diff(
            'second',
            first(planned_at ORDER BY call_seq) FILTER (observable),
            last(planned_at ORDER BY call_seq) FILTER (observable)
        ) AS planned_run_s
    FROM (
        SELECT *, coalesce(latitude BETWEEN -20.05 AND -19.75 AND longitude BETWEEN -44.05 AND -43.85, false) AS observable
        FROM delays LEFT JOIN bus_stops USING (stop_id)
    )
    GROUP BY trip_id
)
