WITH choices AS (
    SELECT point_id, latitude, longitude, unnest([
        {place: 1, gyre: 'North Pacific', lat: 35, lon: -140},
        {place: 2, gyre: 'South Pacific', lat: -30, lon: -120},
        {place: 3, gyre: 'North Atlantic', lat: 30, lon: -40},
        {place: 4, gyre: 'South Atlantic', lat: -30, lon: -20},
        {place: 5, gyre: 'Indian Ocean', lat: -25, lon: 80}
    ], recursive := true)
    FROM scored_points
    WHERE abs(latitude) <= 90 AND isfinite(longitude)
), tied AS (
    SELECT point_id, place, gyre,
           2 * 6371 * asin(sqrt(least(1, sin(radians(lat - latitude) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ** 2))) AS km
    FROM choices
    QUALIFY km <= min(km) OVER (PARTITION BY point_id) + 1e-6
)
SELECT cluster_label, gyre, count(*) AS point_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster_label) AS share_of_cluster,
       count(*) / sum(count(*)) OVER (PARTITION BY gyre) AS share_of_gyre
FROM scored_points JOIN (SELECT point_id, arg_min(gyre, place) AS gyre FROM tied GROUP BY point_id) USING (point_id)
GROUP BY cluster_label, gyre
