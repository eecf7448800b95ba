SELECT DISTINCT reading_id, station_id, obs_date,
       if(isnan(COLUMNS(* EXCLUDE (reading_id, station_id, obs_date, received_at))), NULL,
          COLUMNS(* EXCLUDE (reading_id, station_id, obs_date, received_at))) AS "\0",
       received_at, (make_timestamp(epoch_us(received_at))::DATE - obs_date)::INTEGER AS delay_days
FROM sensor_readings
