SELECT lat, lon, count(weight) AS degree, coalesce(sum(weight), 0) AS strength,
       if(count(*) OVER () = 1, 1, count(weight) / (count(*) OVER () - 1)) AS degree_centrality
FROM $fine_cells LEFT JOIN $fine_arcs USING (lat, lon)
GROUP BY lat, lon
