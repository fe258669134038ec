WITH RECURSIVE slow AS (
    SELECT floor(latitude / 0.0025::DOUBLE)::BIGINT AS cell_lat,
        floor(longitude / 0.0025::DOUBLE)::BIGINT AS cell_lon, count(*) AS reports
    FROM history GROUP BY ALL HAVING count(*) >= 5 AND 2 * count(*) FILTER (velocidade < 15) > count(*)
),
touching AS (
    SELECT a.cell_lat AS via_lat, a.cell_lon AS via_lon, b.*
    FROM slow a JOIN slow b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
),
reached AS (
    SELECT *, cell_lat AS via_lat, cell_lon AS via_lon, reports AS via_reports FROM slow
    UNION
    SELECT r.cell_lat, r.cell_lon, r.reports, t.cell_lat, t.cell_lon, t.reports
    FROM reached r JOIN touching t USING (via_lat, via_lon)
)
SELECT cell_lat, cell_lon, reports,
    min(via_lat) AS region_lat, first(via_lon ORDER BY via_lat, via_lon) AS region_lon,
    count(*) AS region_cells, sum(via_reports)::BIGINT AS region_reports
FROM reached GROUP BY ALL
