SELECT round(latitude) + 0 AS grid_lat, round(longitude) + 0 AS grid_lon, obs_date,
       count(DISTINCT reading_id) AS hotspot_readings,
       max(microplastic_concentration) AS peak_concentration,
       min(received_at) AS first_received_at
FROM sensor_readings
WHERE obs_date IS NOT NULL AND isfinite(latitude) AND isfinite(longitude) AND isfinite(microplastic_concentration)
  AND microplastic_concentration > (FROM $exact_threshold)
GROUP BY grid_lat, grid_lon, obs_date
