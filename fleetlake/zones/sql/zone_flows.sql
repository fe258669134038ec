SELECT floor(previous_lat / 0.01::DOUBLE)::BIGINT AS from_lat,
    floor(previous_lon / 0.01::DOUBLE)::BIGINT AS from_lon, cell_lat AS to_lat, cell_lon AS to_lon,
    count(*) AS moves, count(DISTINCT id_veiculo) AS vehicles,
    count(*) / sum(count(*)) OVER (PARTITION BY from_lat, from_lon) AS outflow_share
FROM track
WHERE gap_s <= 300 AND greatest(abs(to_lat - from_lat), abs(to_lon - from_lon)) = 1
GROUP BY 1, 2, 3, 4
