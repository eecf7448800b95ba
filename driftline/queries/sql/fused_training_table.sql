WITH sampled AS (
    SELECT *, grid_lat AS latitude, grid_lon AS longitude FROM $source_fusion_job WHERE sample_count > 0
), distances AS (
    SELECT p.latitude, p.longitude, kind,
           2 * 6371 * asin(sqrt(least(1, sin(radians(s.latitude - p.latitude) / 2) ** 2 + cos(radians(p.latitude))
               * cos(radians(s.latitude)) * sin(radians(s.longitude - p.longitude) / 2) ** 2))) AS km
    FROM (SELECT DISTINCT latitude, longitude FROM sampled) AS p JOIN $sites AS s ON kind IN ('coast', 'river')
), nearest AS (
    SELECT latitude, longitude, min(km) FILTER (kind = 'coast') AS distance_from_coastline,
           min(km) FILTER (kind = 'river') AS distance_from_river_mouth
    FROM distances
    GROUP BY latitude, longitude
)
SELECT obs_date, latitude, longitude, sea_surface_temperature, salinity, wind_speed, ocean_current_velocity,
       chlorophyll_concentration, wave_height, distance_from_coastline, distance_from_river_mouth,
       microplastic_concentration
FROM sampled LEFT JOIN nearest USING (latitude, longitude)
