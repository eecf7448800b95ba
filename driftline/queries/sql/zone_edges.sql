SELECT printf('%.1f_%.1f', source_lat, source_lon) AS source, printf('%.1f_%.1f', target_lat, target_lon) AS target,
       weight, distance
FROM $cell_links
WHERE cell_size = 5
