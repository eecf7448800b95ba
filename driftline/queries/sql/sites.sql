-- The coast vertices and river mouths that lie on the globe.
SELECT * FROM (
    SELECT 'coast' AS kind, coast_point_id AS site_id, latitude, longitude FROM coast_points
    UNION ALL
    SELECT 'river', river_id, latitude, longitude FROM river_mouths
)
WHERE abs(latitude) <= 90 AND isfinite(longitude)
