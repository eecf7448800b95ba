-- The text of a JSON string keeps its quotes, so only JSON numbers pass these casts.
SELECT export_id, point_no::INTEGER AS point_no,
       try_cast((point -> 'Latitude')::VARCHAR AS DOUBLE) AS latitude,
       try_cast((point -> 'Longitude')::VARCHAR AS DOUBLE) AS longitude,
       try_cast((point -> 'Sea_Surface_Temperature')::VARCHAR AS DOUBLE) AS sea_surface_temperature,
       try_cast((point -> 'Salinity')::VARCHAR AS DOUBLE) AS salinity,
       try_cast((point -> 'Wind_Speed')::VARCHAR AS DOUBLE) AS wind_speed,
       try_cast((point -> 'Ocean_Current_Velocity')::VARCHAR AS DOUBLE) AS ocean_current_velocity,
       try_cast((point -> 'Microplastic_Concentration')::VARCHAR AS DOUBLE) AS microplastic_concentration,
       try_cast((point -> 'cluster')::VARCHAR AS INTEGER) AS cluster_label,
       try_cast((point -> 'prediction')::VARCHAR AS DOUBLE) AS prediction,
       try_cast((point -> 'Hotspot')::VARCHAR AS INTEGER) AS hotspot
FROM (
    SELECT export_id, generate_subscripts(points, 1) AS point_no, unnest(points) AS point
    FROM (SELECT export_id, json_extract(document, '$.points[*]') AS points FROM $readable_exports)
)
