WITH buoys AS (
    SELECT grid_lat, grid_lon, obs_date, count(*) AS reports, avg(sea_surface_temperature) AS sea_surface_temperature,
           avg(salinity) AS salinity, avg(wind_speed) AS wind_speed, avg(current_speed) AS buoy_speed
    FROM $buoy_cells
    GROUP BY ALL
), pixels AS (
    SELECT round(latitude) + 0 AS grid_lat, if(round(longitude) = 180, -180, round(longitude) + 0) AS grid_lon,
           obs_date, count(*) AS pixels, avg(sqrt(current_east ** 2 + current_north ** 2)) AS pixel_speed,
           avg(chlorophyll_concentration) AS chlorophyll_concentration, avg(wave_height) AS wave_height
    FROM $satellite_pixels
    GROUP BY ALL
), trawls AS (
    SELECT round(latitude) + 0 AS grid_lat, if(round(longitude) = 180, -180, round(longitude) + 0) AS grid_lon,
           make_timestamp(epoch_us(sampled_at))::DATE AS obs_date, count(*) AS samples,
           avg(microplastic_concentration) AS microplastic_concentration
    FROM $trawl_geojson_ingest
    GROUP BY ALL
)
SELECT grid_lat, grid_lon, obs_date,
       coalesce(reports, 0) AS report_count, coalesce(pixels, 0) AS pixel_count, coalesce(samples, 0) AS sample_count,
       sea_surface_temperature, salinity, wind_speed, coalesce(pixel_speed, buoy_speed) AS ocean_current_velocity,
       chlorophyll_concentration, wave_height, microplastic_concentration
FROM buoys FULL JOIN pixels USING (grid_lat, grid_lon, obs_date) FULL JOIN trawls USING (grid_lat, grid_lon, obs_date)
