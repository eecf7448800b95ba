SELECT report_id, observed_at, grid_lat, grid_lon, current_speed,
       count(current_speed) OVER recent AS window_count, avg(current_speed) OVER recent AS rolling_30d_current
FROM $buoy_cells
WINDOW recent AS (PARTITION BY grid_lat, grid_lon ORDER BY epoch_us(observed_at) RANGE 2592000000000 PRECEDING)
