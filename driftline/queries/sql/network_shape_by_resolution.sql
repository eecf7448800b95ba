WITH degrees AS (
    SELECT cell_size, count(weight) AS degree
    FROM $grid_pyramid LEFT JOIN $cell_arcs USING (cell_size, lat, lon)
    GROUP BY cell_size, lat, lon
)
SELECT cell_size, count(*) AS total_nodes, (sum(degree) // 2)::BIGINT AS total_edges,
       count(*) FILTER (degree = 0) AS isolated_nodes, max(degree) AS max_degree,
       (SELECT avg(distance) FROM $cell_links AS link WHERE link.cell_size = degrees.cell_size) AS avg_link_distance,
       if(count(*) = 1, 0, sum(degree) / (count(*) * (count(*) - 1))) AS graph_density
FROM degrees
GROUP BY cell_size
