WITH cards AS (
    SELECT export_id,
           100 * coalesce(try_cast((document -> '$.metrics.rf_accuracy')::VARCHAR AS DOUBLE), 0) AS accuracy_percent,
           coalesce(try_cast((document -> '$.metrics.silhouette_score')::VARCHAR AS DOUBLE), 0) AS silhouette_score,
           coalesce(try_cast((document -> '$.metrics.hotspot_threshold')::VARCHAR AS DOUBLE), 0) AS hotspot_threshold,
           count(point_no) AS point_count,
           count(*) FILTER (hotspot = 1) AS hotspot_count
    FROM $readable_exports LEFT JOIN $export_points_flatten USING (export_id)
    GROUP BY export_id, document
)
SELECT export_id, point_count IS NOT NULL AS readable, cards.* EXCLUDE export_id
FROM export_documents LEFT JOIN cards USING (export_id)
