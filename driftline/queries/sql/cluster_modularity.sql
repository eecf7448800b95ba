WITH arcs AS (
    SELECT own.cluster_label, own.cluster_label = other.cluster_label AS inside, weight
    FROM $fine_arcs JOIN $fine_cells AS own USING (lat, lon)
    JOIN $fine_cells AS other ON other.lat = other_lat AND other.lon = other_lon
), sums AS (
    SELECT cluster_label, node_count, count(*) FILTER (inside) // 2 AS inside_edges,
           count(*) FILTER (NOT inside) AS boundary_edges,
           coalesce(sum(weight) FILTER (inside), 0) / 2 AS inside_weight,
           coalesce(sum(weight) FILTER (NOT inside), 0) AS boundary_weight,
           (SELECT nullif(sum(weight), 0) FROM $fine_edges) AS total
    FROM (SELECT cluster_label, count(*) AS node_count FROM $fine_cells GROUP BY cluster_label)
    LEFT JOIN arcs USING (cluster_label)
    GROUP BY cluster_label, node_count
)
SELECT * EXCLUDE total,
       inside_weight / total - ((2 * inside_weight + boundary_weight) / (2 * total)) ** 2 AS modularity_term
FROM sums
