SELECT line_id, file_name, try_cast(fields[1] AS DATE) AS obs_date, numbers[2] AS latitude, numbers[3] AS longitude,
       numbers[4] AS sea_surface_temperature, numbers[5] AS salinity, numbers[6] AS wind_speed,
       numbers[7] AS ocean_current_velocity, numbers[8] AS chlorophyll_concentration, numbers[9] AS wave_height,
       numbers[10] AS distance_from_coastline, numbers[11] AS distance_from_river_mouth,
       numbers[12] AS microplastic_concentration
FROM (SELECT *, [try_cast(nullif(field, 'NaN') AS DOUBLE) FOR field IN fields] AS numbers FROM $classified_lines)
WHERE status = 'accepted'
