WITH distances AS NOT MATERIALIZED (
    SELECT report_id, site_id,
           2 * 6371 * asin(sqrt(least(1, sin(radians(s.latitude - p.latitude) / 2) ** 2 + cos(radians(p.latitude))
               * cos(radians(s.latitude)) * sin(radians(s.longitude - p.longitude) / 2) ** 2))) AS km
    FROM $buoy_latest_reports AS p JOIN $sites AS s ON kind = 'coast'
), nearest AS (
    SELECT report_id, min(site_id) AS coast_point_id, arg_min(km, site_id) AS km
    FROM distances JOIN (SELECT report_id, min(km) AS least_km FROM distances GROUP BY report_id) USING (report_id)
    WHERE km <= least_km + 1e-6
    GROUP BY report_id
)
SELECT report_id, coast_point_id, shore_id, km AS distance_from_coastline
FROM $buoy_latest_reports LEFT JOIN nearest USING (report_id) LEFT JOIN coast_points USING (coast_point_id)
