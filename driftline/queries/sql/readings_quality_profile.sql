SELECT column_name, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (value = 0) AS zero_count,
       count(*) FILTER (value < 0) AS negative_count,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value,
       avg(value) FILTER (isfinite(value)) AS mean_value,
       avg(if(isfinite(value), value, 0)) AS filled_mean
FROM sensor_readings
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (reading_id, station_id, obs_date, received_at))))
GROUP BY column_name
