SELECT obs_date,
       if(isnan(COLUMNS(* EXCLUDE (reading_id, station_id, obs_date, received_at))), NULL,
          COLUMNS(* EXCLUDE (reading_id, station_id, obs_date, received_at))) AS "\0"
FROM sensor_readings
