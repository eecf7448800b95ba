WITH distances AS (
    SELECT sample_id, site_id,
           2 * 6371 * asin(sqrt(least(1, sin(radians(s.latitude - p.latitude) / 2) ** 2 + cos(radians(p.latitude))
               * cos(radians(s.latitude)) * sin(radians(s.longitude - p.longitude) / 2) ** 2))) AS km
    FROM $trawl_geojson_ingest AS p JOIN $sites AS s ON kind = 'river'
), nearest AS (
    SELECT sample_id, min(site_id) AS river_id, arg_min(km, site_id) AS km
    FROM distances JOIN (SELECT sample_id, min(km) AS least_km FROM distances GROUP BY sample_id) USING (sample_id)
    WHERE km <= least_km + 1e-6
    GROUP BY sample_id
)
SELECT sample_id, river_id, river_name, discharge, km AS distance_from_river_mouth
FROM $trawl_geojson_ingest LEFT JOIN nearest USING (sample_id) LEFT JOIN river_mouths USING (river_id)
