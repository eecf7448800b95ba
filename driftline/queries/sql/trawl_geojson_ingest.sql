WITH features AS (
    SELECT DISTINCT sample_id, expedition_id, try_cast(feature_json AS JSON) AS feature FROM trawl_samples
), located AS (
    SELECT *, feature ->> '$.properties.sampled_at' AS written,
           CASE feature ->> '$.geometry.type'
               WHEN 'Point' THEN feature -> '$.geometry.coordinates'
               WHEN 'LineString' THEN feature -> '$.geometry.coordinates[0]' END AS vertex
    FROM features
), typed AS (
    SELECT sample_id, expedition_id,
           if(regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)'),
              try_strptime(replace(written, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'), NULL) AS sampled_at,
           try_cast((vertex -> 1)::VARCHAR AS DOUBLE) AS latitude,
           try_cast((vertex -> 0)::VARCHAR AS DOUBLE) AS longitude,
           try_cast((feature -> '$.properties.concentration')::VARCHAR AS DOUBLE) AS microplastic_concentration,
           feature ->> '$.properties.notes' AS notes
    FROM located
)
SELECT * REPLACE (if(longitude = 180, -180, longitude) AS longitude)
FROM typed
WHERE sampled_at IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND microplastic_concentration >= 0
