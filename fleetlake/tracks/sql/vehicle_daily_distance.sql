SELECT id_veiculo, data_posicao, count(*) AS positions,
    coalesce(sum(step_m) FILTER (same_day), 0) / 1000 AS distance_km,
    coalesce(sum(step_m) FILTER (same_day AND gap_s <= 300 AND 3.6 * step_m / gap_s <= 100), 0) / 1000
        AS plausible_km
FROM (SELECT *, previous_at::DATE = timestamp_posicao::DATE AS same_day FROM track)
GROUP BY ALL
