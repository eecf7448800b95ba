-- The clean buoy observations with their 1-degree cell, UTC day and current speed.
SELECT *, round(latitude) + 0 AS grid_lat, if(round(longitude) = 180, -180, round(longitude) + 0) AS grid_lon,
       make_timestamp(epoch_us(observed_at))::DATE AS obs_date,
       sqrt(current_east ** 2 + current_north ** 2) AS current_speed
FROM $buoy_latest_reports
