WITH RECURSIVE labels(lat, lon, earliest) USING KEY (lat, lon) AS (
    SELECT lat, lon, [lat, lon] FROM $fine_cells
    UNION ALL
    SELECT known.lat, known.lon, min(news.earliest)
    FROM labels AS news JOIN $fine_arcs USING (lat, lon)
    JOIN recurring.labels AS known ON known.lat = other_lat AND known.lon = other_lon
    WHERE news.earliest < known.earliest
    GROUP BY known.lat, known.lon
)
SELECT lat, lon, earliest[1] AS component_lat, earliest[2] AS component_lon,
       count(*) OVER (PARTITION BY earliest) AS component_size
FROM labels
