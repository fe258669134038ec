SELECT * EXCLUDE (data_posicao, cell_lat, cell_lon, millionths),
    cell_lat * 0.01::DOUBLE AS zone_lat, cell_lon * 0.01::DOUBLE AS zone_lon, data_posicao
FROM readings
