SELECT run_id,
       CASE cluster_label WHEN 0 THEN 'North Pacific' WHEN 1 THEN 'North Atlantic' WHEN 2 THEN 'South Pacific'
                          WHEN 3 THEN 'South Atlantic' WHEN 4 THEN 'Indian Ocean' ELSE 'Unknown' END AS cluster_name,
       count(*) AS total, count(*) FILTER (hotspot = 1) AS hotspots,
       avg(microplastic_concentration) FILTER (isfinite(microplastic_concentration)) AS avg_conc
FROM scored_points
GROUP BY run_id, cluster_name
