SELECT grid_lat, grid_lon, obs_date, count(*) AS day_count,
       any_value(window_count) AS window_count, any_value(mean) AS rolling_30d_current
FROM (
    SELECT *, count(*) OVER recent AS window_count, avg(ocean_current_velocity) OVER recent AS mean
    FROM $filled_readings
    WHERE obs_date IS NOT NULL
    WINDOW recent AS (PARTITION BY grid_lat, grid_lon ORDER BY obs_date RANGE INTERVAL 30 DAYS PRECEDING)
)
GROUP BY grid_lat, grid_lon, obs_date
