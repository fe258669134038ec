SELECT id_veiculo, timestamp_posicao, previous_at, gap_s, step_m AS distance_m,
    3.6 * step_m / gap_s AS implied_kmh
FROM track WHERE implied_kmh > 100
