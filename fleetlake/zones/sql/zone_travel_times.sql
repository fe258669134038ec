WITH RECURSIVE stays AS (
    SELECT * FROM track
    WHERE gap_s IS NULL OR gap_s > 300
        OR floor(previous_lat / 0.01::DOUBLE) <> cell_lat OR floor(previous_lon / 0.01::DOUBLE) <> cell_lon
),
moves AS (
    SELECT lag(cell_lat) OVER by_stay AS from_lat, lag(cell_lon) OVER by_stay AS from_lon, cell_lat, cell_lon,
        date_diff('second', lag(timestamp_posicao) OVER by_stay, timestamp_posicao) AS took
    FROM stays
    WINDOW by_stay AS (PARTITION BY id_veiculo ORDER BY timestamp_posicao)
    QUALIFY gap_s <= 300 AND greatest(abs(cell_lat - from_lat), abs(cell_lon - from_lon)) = 1
),
links AS (
    SELECT from_lat, from_lon, cell_lat, cell_lon, list(took ORDER BY took)[(count(*) + 1) // 2] AS took
    FROM moves GROUP BY 1, 2, 3, 4
),
-- A label is [seconds, hops]; each step keeps only the labels that beat a cell's best so far.
best (cell_lat, cell_lon, label) USING KEY (cell_lat, cell_lon) AS (
    (
        SELECT cell_lat, cell_lon, [0, 0]::BIGINT[] FROM track
        GROUP BY 1, 2 ORDER BY count(*) DESC, cell_lat, cell_lon LIMIT 1
    )
    UNION ALL
    SELECT l.cell_lat, l.cell_lon, min([b.label[1] + l.took, b.label[2] + 1])
    FROM best b
    JOIN links l ON l.from_lat = b.cell_lat AND l.from_lon = b.cell_lon
    LEFT JOIN recurring.best known ON known.cell_lat = l.cell_lat AND known.cell_lon = l.cell_lon
    WHERE known.label IS NULL OR [b.label[1] + l.took, b.label[2] + 1] < known.label
    GROUP BY 1, 2
)
SELECT cell_lat, cell_lon, label[1] AS travel_s, label[2]::INTEGER AS hops FROM best
