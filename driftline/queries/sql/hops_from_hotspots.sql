WITH RECURSIVE reached(lat, lon, hops, origin) USING KEY (lat, lon) AS (
    SELECT lat, lon, 0, [lat, lon] FROM $fine_cells WHERE hotspot_ratio >= 0.5
    UNION ALL
    SELECT other_lat, other_lon, min(news.hops) + 1, min(news.origin)
    FROM reached AS news JOIN $fine_arcs USING (lat, lon)
    ANTI JOIN recurring.reached AS known ON known.lat = other_lat AND known.lon = other_lon
    GROUP BY other_lat, other_lon
)
SELECT lat, lon, hops, origin[1] AS origin_lat, origin[2] AS origin_lon
FROM $fine_cells LEFT JOIN reached USING (lat, lon)
