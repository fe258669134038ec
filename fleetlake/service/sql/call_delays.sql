SELECT id_veiculo, stop_id, planned_at, call_id, trip_id, call_seq, id_linha, delay_s FROM delays
