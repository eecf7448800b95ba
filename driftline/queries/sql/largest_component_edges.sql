SELECT link.*, component_size
FROM $fine_edges AS link JOIN (
    SELECT * FROM $fine_components QUALIFY rank() OVER (ORDER BY component_size DESC, component_lat, component_lon) = 1
) ON source_lat = lat AND source_lon = lon
