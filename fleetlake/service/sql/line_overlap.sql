WITH served AS (
    SELECT id_linha, cell_lat, cell_lon, count(*) OVER (PARTITION BY id_linha) AS cells
    FROM readings WHERE id_linha IS NOT NULL GROUP BY id_linha, cell_lat, cell_lon HAVING count(*) >= 5
)
SELECT a.id_linha AS line_a, b.id_linha AS line_b, a.cells AS cells_a, b.cells AS cells_b,
    count(*) AS shared_cells, count(*) / (a.cells + b.cells - count(*)) AS jaccard
FROM served a JOIN served b USING (cell_lat, cell_lon)
WHERE a.id_linha < b.id_linha GROUP BY 1, 2, 3, 4
