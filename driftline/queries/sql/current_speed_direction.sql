SELECT * EXCLUDE (east, north), sqrt(east ** 2 + north ** 2) AS net_speed,
       if(net_speed > 0, (degrees(atan2(east, north)) + 360) % 360, NULL) AS direction_degrees
FROM (
    SELECT grid_lat, grid_lon, obs_date, count(*) AS report_count, avg(current_speed) AS mean_speed,
           round(avg(current_east), 9) AS east, round(avg(current_north), 9) AS north
    FROM $buoy_cells
    WHERE current_speed IS NOT NULL
    GROUP BY grid_lat, grid_lon, obs_date
)
