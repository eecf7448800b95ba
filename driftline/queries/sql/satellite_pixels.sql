WITH latest AS (
    SELECT * FROM satellite_tiles
    QUALIFY row_number() OVER (PARTITION BY obs_date, south_lat, west_lon ORDER BY produced_at DESC, tile_id DESC) = 1
), pixels AS (
    SELECT tile_id, i::INTEGER AS pixel_no, obs_date,
           (south_lat + 0.125 + 0.25 * (i // 8))::DOUBLE AS latitude,
           (west_lon + 0.125 + 0.25 * (i % 8))::DOUBLE AS longitude,
           nullif(current_east[i + 1], -32768) / 1000 AS current_east,
           nullif(current_north[i + 1], -32768) / 1000 AS current_north,
           nullif(chlorophyll_concentration[i + 1], -32768) / 1000 AS chlorophyll_concentration,
           nullif(wave_height[i + 1], -32768) / 1000 AS wave_height
    FROM (SELECT *, unnest(range(64)) AS i FROM latest)
)
SELECT * REPLACE (if(longitude >= 180, longitude - 360, longitude) AS longitude)
FROM pixels
WHERE coalesce(current_east, current_north, chlorophyll_concentration, wave_height) IS NOT NULL
