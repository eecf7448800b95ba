SELECT buoy_id, observed_at, report_id, sea_surface_temperature, tile_id, chlorophyll_concentration, wave_height,
       sqrt(p.current_east ** 2 + p.current_north ** 2) AS ocean_current_velocity
FROM $buoy_cells AS b LEFT JOIN $satellite_pixels AS p
    ON p.obs_date = b.obs_date
    AND b.latitude >= p.latitude - 0.125 AND b.latitude < p.latitude + 0.125
    AND b.longitude >= p.longitude - 0.125 AND b.longitude < p.longitude + 0.125
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY tile_id DESC) = 1
