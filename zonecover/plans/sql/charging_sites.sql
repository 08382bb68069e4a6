WITH RECURSIVE
charges AS (
    SELECT vin, lat, lon, [floor(lat * 1000)::BIGINT, floor(lon * 1000)::BIGINT] AS cell
    FROM telemetry_history
    WHERE charging AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0)
),
cells AS (SELECT DISTINCT cell FROM charges),
reach(cell, origin) AS (
    SELECT cell, cell FROM cells
    UNION
    SELECT c.cell, origin FROM reach r JOIN cells c
        ON abs(c.cell[1] - r.cell[1]) <= 1 AND abs(c.cell[2] - r.cell[2]) <= 1
)
SELECT site[1] AS cell_lat, site[2] AS cell_lon, count(DISTINCT cell) AS n_cells,
       count(*) AS n_rows, count(DISTINCT vin) AS n_vehicles, avg(lat) AS lat, avg(lon) AS lon
FROM charges JOIN (SELECT cell, min(origin) AS site FROM reach GROUP BY cell) USING (cell)
GROUP BY site
