-- At each cell size, the links that either end picked among its six nearest cells within 8 degrees.
WITH picks AS (
    SELECT a.cell_size, least([a.lat, a.lon], [b.lat, b.lon]) AS earlier,
           greatest([a.lat, a.lon], [b.lat, b.lon]) AS later,
           (a.avg_concentration + b.avg_concentration) / 2 AS weight,
           sqrt((a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2) AS distance
    FROM $grid_pyramid AS a JOIN $grid_pyramid AS b
        ON a.cell_size = b.cell_size AND abs(a.lat - b.lat) <= 8 AND abs(a.lon - b.lon) <= 8
    WHERE distance > 0 AND distance <= 8
    QUALIFY row_number() OVER (PARTITION BY a.cell_size, a.lat, a.lon ORDER BY distance, b.lat, b.lon) <= 6
)
SELECT DISTINCT cell_size, earlier[1] AS source_lat, earlier[2] AS source_lon,
       later[1] AS target_lat, later[2] AS target_lon, weight, distance
FROM picks
