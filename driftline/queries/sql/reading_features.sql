SELECT reading_id, obs_date, grid_lat, grid_lon,
       sea_surface_temperature, salinity, wind_speed, ocean_current_velocity, chlorophyll_concentration,
       wave_height, distance_from_coastline, distance_from_river_mouth, seasonal_index,
       avg(ocean_current_velocity) OVER (
           PARTITION BY grid_lat, grid_lon ORDER BY obs_date RANGE INTERVAL 30 DAYS PRECEDING
       ) AS rolling_30d_current,
       microplastic_concentration
FROM $filled_readings
