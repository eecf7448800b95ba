WITH wanted AS (
    SELECT export_id, document, unnest([
        {figure: 'rf_accuracy', parent: '$.metrics.', fallback: 0.9998},
        {figure: 'silhouette_score', parent: '$.metrics.', fallback: 0.655},
        {figure: 'hotspot_threshold', parent: '$.metrics.', fallback: 33.3},
        {figure: 'Ocean_Current_Velocity', parent: '$.metrics.feature_importances.', fallback: 0.457},
        {figure: 'cluster', parent: '$.metrics.feature_importances.', fallback: 0.189},
        {figure: 'Wind_Speed', parent: '$.metrics.feature_importances.', fallback: 0.134},
        {figure: 'Rolling_30D_Current', parent: '$.metrics.feature_importances.', fallback: 0.097}
    ], recursive := true)
    FROM $readable_exports
), found AS (
    SELECT *, try_cast(json_extract(document, parent || figure)::VARCHAR AS DOUBLE) AS number FROM wanted
)
SELECT export_id, figure, coalesce(number, fallback) AS figure_value, number IS NULL AS is_fallback FROM found
UNION ALL
SELECT export_id, 'hotspot_count', hotspot_count, false FROM $model_dashboard_job WHERE readable
