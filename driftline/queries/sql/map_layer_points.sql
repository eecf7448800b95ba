SELECT point_id, run_id, latitude, longitude,
       CASE cluster_label WHEN 0 THEN '#3498db' WHEN 1 THEN '#e74c3c' WHEN 2 THEN '#2ecc71' WHEN 3 THEN '#f1c40f'
                          WHEN 4 THEN '#9b59b6' ELSE '#ffffff' END AS color,
       if(hotspot = 1, 150000, 15000) AS marker_size
FROM scored_points
WHERE isfinite(latitude) AND isfinite(longitude)
