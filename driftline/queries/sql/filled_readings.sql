-- The readings with missing numbers as 0, their 1-degree cell and their month.
WITH filled AS (
    SELECT reading_id, obs_date, received_at,
           if(isfinite(COLUMNS(* EXCLUDE (reading_id, station_id, obs_date, received_at))),
              COLUMNS(* EXCLUDE (reading_id, station_id, obs_date, received_at)), 0) AS "\0"
    FROM sensor_readings
)
SELECT *, round(latitude) + 0 AS grid_lat, round(longitude) + 0 AS grid_lon,
       coalesce(month(obs_date), 0)::INTEGER AS seasonal_index
FROM filled
