WITH candidates AS (
    SELECT sample_id, b.*, epoch_us(observed_at) - epoch_us(sampled_at) AS offset_micros,
           2 * 6371 * asin(sqrt(least(1, sin(radians(s.latitude - b.latitude) / 2) ** 2 + cos(radians(b.latitude))
               * cos(radians(s.latitude)) * sin(radians(s.longitude - b.longitude) / 2) ** 2))) AS distance_km
    FROM $trawl_geojson_ingest AS s JOIN $buoy_latest_reports AS b
        ON epoch_us(observed_at) BETWEEN epoch_us(sampled_at) - 86400000000 AND epoch_us(sampled_at) + 86400000000
), matches AS (
    SELECT * FROM candidates
    WHERE distance_km <= 100
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY abs(offset_micros), report_id) = 1
)
SELECT sample_id, microplastic_concentration, report_id, buoy_id, trunc(offset_micros / 1e6)::BIGINT AS offset_seconds,
       distance_km, sea_surface_temperature, salinity, wind_speed
FROM $trawl_geojson_ingest LEFT JOIN matches USING (sample_id)
