WITH triangles AS (
    SELECT a.lat, a.lon, count(*) AS triangles,
           sum(cbrt(a.weight * b.weight * c.weight)) / (SELECT nullif(max(weight), 0) FROM $fine_edges) AS intensity
    FROM $fine_edges AS c
    JOIN $fine_arcs AS a ON a.other_lat = c.source_lat AND a.other_lon = c.source_lon
    JOIN $fine_arcs AS b
        ON b.other_lat = c.target_lat AND b.other_lon = c.target_lon AND b.lat = a.lat AND b.lon = a.lon
    GROUP BY a.lat, a.lon
)
SELECT lat, lon, coalesce(triangles, 0) AS triangle_count,
       coalesce(2 * intensity / (degree * (degree - 1)), 0) AS clustering_coeff
FROM $fine_degree_centrality LEFT JOIN triangles USING (lat, lon)
