-- The scored points that enter the network.
SELECT * FROM scored_points
WHERE isfinite(latitude) AND isfinite(longitude)
  AND isfinite(microplastic_concentration) AND microplastic_concentration >= 0
