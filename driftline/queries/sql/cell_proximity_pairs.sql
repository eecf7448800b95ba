SELECT a.lat AS source_lat, a.lon AS source_lon, b.lat AS target_lat, b.lon AS target_lon,
       sqrt((a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2) AS distance
FROM $grid_pyramid AS a JOIN $grid_pyramid AS b ON b.lat BETWEEN a.lat AND a.lat + 8
WHERE a.cell_size = 1 AND b.cell_size = 1 AND (a.lat < b.lat OR a.lon < b.lon) AND distance <= 8
