WITH archive AS (
    SELECT buoy_id, observed_at, 'kept' AS merge_action, latitude, longitude,
           if(isfinite(COLUMNS('^(sea_|salinity|wind_|current_).*')),
              nullif(COLUMNS('^(sea_|salinity|wind_|current_).*'), -999), NULL) AS "\0"
    FROM $buoy_archive_standardise JOIN buoy_archive USING (record_id, buoy_id)
    WHERE is_valid
    QUALIFY record_id = max(record_id) OVER (PARTITION BY buoy_id, observed_at)
)
SELECT * FROM archive ANTI JOIN $buoy_latest_reports USING (buoy_id, observed_at)
UNION ALL BY NAME
SELECT feed.* EXCLUDE (report_id, received_at), if(archive.merge_action IS NULL, 'inserted', 'updated') AS merge_action
FROM $buoy_latest_reports AS feed LEFT JOIN archive USING (buoy_id, observed_at)
