SELECT trip_id, id_linha, id_veiculo, planned_at,
    CASE WHEN id_veiculo IS NULL THEN 'unassigned' ELSE 'silent' END AS reason
FROM (SELECT DISTINCT ON (trip_id) * FROM calls ORDER BY call_seq) departure
WHERE NOT EXISTS (
    SELECT 1 FROM history p
    WHERE p.id_veiculo = departure.id_veiculo AND p.id_linha = departure.id_linha
        AND date_diff('second', departure.planned_at, p.timestamp_posicao) BETWEEN -300 AND 600
)
