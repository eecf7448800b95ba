SELECT buoy_id, observed_at, report_id, latitude, if(longitude >= 180, longitude - 360, longitude) AS longitude,
       if(isfinite(COLUMNS('^(sea_|salinity|wind_|current_).*')),
          nullif(COLUMNS('^(sea_|salinity|wind_|current_).*'), -999), NULL) AS "\0",
       received_at
FROM buoy_reports
WHERE observed_at IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude - 90) <= 270
QUALIFY row_number() OVER (PARTITION BY buoy_id, observed_at ORDER BY received_at DESC, report_id DESC) = 1
