SELECT lat, lon, point_count, avg_concentration,
       row_number() OVER (ORDER BY round(avg_concentration, 6) DESC, lat, lon) AS cell_rank,
       (cell_rank - 1) / greatest(count(*) OVER () - 1, 1) AS relative_rank,
       CASE WHEN relative_rank < 0.15 THEN 'Critical' WHEN relative_rank < 0.35 THEN 'High'
            WHEN relative_rank < 0.60 THEN 'Moderate' ELSE 'Low' END AS tier
FROM $fine_cells
