WITH placed AS (
    SELECT *, round_even(latitude / cell_size, 0) * cell_size + 0 AS lat,
           round_even(longitude / cell_size, 0) * cell_size + 0 AS lon
    FROM (SELECT *, unnest([5, 1, 0.25]::DOUBLE[]) AS cell_size FROM $usable_points)
)
SELECT cell_size, lat, lon, count(*) AS point_count, avg(microplastic_concentration) AS avg_concentration,
       avg((hotspot = 1)::INTEGER) AS hotspot_ratio,
       first(cluster_label ORDER BY peers DESC, cluster_label) AS cluster_label
FROM (SELECT *, count(*) OVER (PARTITION BY cell_size, lat, lon, cluster_label) AS peers FROM placed)
GROUP BY cell_size, lat, lon
