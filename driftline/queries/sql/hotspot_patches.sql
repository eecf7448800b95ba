WITH RECURSIVE labels(lat, lon, earliest) USING KEY (lat, lon) AS (
    SELECT lat, lon, [lat, lon] FROM $fine_cells WHERE hotspot_ratio >= 0.5
    UNION ALL
    SELECT known.lat, known.lon, min(news.earliest)
    FROM labels AS news JOIN recurring.labels AS known
        ON abs(known.lat - news.lat) <= 0.25 AND abs(known.lon - news.lon) <= 0.25
    WHERE news.earliest < known.earliest
    GROUP BY known.lat, known.lon
)
SELECT earliest[1] AS patch_lat, earliest[2] AS patch_lon, count(*) AS cell_count,
       sum(cell.point_count)::BIGINT AS point_count,
       sum(cell.avg_concentration * cell.point_count) / sum(cell.point_count) AS avg_concentration,
       max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
FROM labels JOIN $fine_cells AS cell USING (lat, lon)
GROUP BY earliest
