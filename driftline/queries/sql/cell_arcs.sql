-- Every link as seen from each of its ends.
SELECT cell_size, source_lat AS lat, source_lon AS lon, target_lat AS other_lat, target_lon AS other_lon, weight
FROM $cell_links
UNION ALL
SELECT cell_size, target_lat, target_lon, source_lat, source_lon, weight FROM $cell_links
