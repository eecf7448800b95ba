WITH predicted AS (
    SELECT round_even(latitude / 5, 0) * 5 + 0 AS lat, round_even(longitude / 5, 0) * 5 + 0 AS lon,
           count(*) AS point_count, avg((prediction = 1)::INTEGER) AS predicted_ratio
    FROM $usable_points
    GROUP BY lat, lon
), measured AS (
    SELECT round_even(latitude / 5, 0) * 5 + 0 AS lat, round_even(longitude / 5, 0) * 5 + 0 AS lon,
           count(*) AS sample_count, avg((microplastic_concentration > threshold)::INTEGER) AS measured_ratio,
           avg(microplastic_concentration) AS measured_concentration
    FROM (SELECT *, quantile_disc(microplastic_concentration, 0.75) OVER () AS threshold FROM $trawl_geojson_ingest)
    GROUP BY lat, lon
)
SELECT lat, lon, point_count, sample_count, predicted_ratio, measured_ratio, measured_concentration,
       (predicted_ratio >= 0.5) = (measured_ratio >= 0.5) AS agrees
FROM predicted JOIN measured USING (lat, lon)
