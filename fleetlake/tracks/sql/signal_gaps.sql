SELECT id_veiculo, previous_at AS gap_start, timestamp_posicao AS gap_end, gap_s,
    previous_line AS id_linha, previous_lat AS latitude, previous_lon AS longitude
FROM track WHERE gap_s > 300 AND gap_s <= 3600
