WITH earlier AS (
    SELECT DISTINCT ON (grid_lat, grid_lon, obs_date) grid_lat, grid_lon, obs_date,
           count(*) OVER recent AS old_window_count,
           avg(ocean_current_velocity) OVER recent AS old_rolling_30d_current
    FROM $filled_readings
    WHERE obs_date IS NOT NULL AND epoch_us(received_at) < epoch_us(TIMESTAMP '2023-12-01')
    WINDOW recent AS (PARTITION BY grid_lat, grid_lon ORDER BY obs_date RANGE INTERVAL 30 DAYS PRECEDING)
)
SELECT grid_lat, grid_lon, obs_date, if(old_window_count IS NULL, 'inserted', 'updated') AS merge_action,
       old_window_count, window_count, old_rolling_30d_current, rolling_30d_current
FROM $stream_rolling_current LEFT JOIN earlier USING (grid_lat, grid_lon, obs_date)
WHERE window_count > coalesce(old_window_count, 0)
