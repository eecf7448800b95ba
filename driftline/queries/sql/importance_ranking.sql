WITH entries AS (
    SELECT export_id, entry.key AS feature, max(entry.id) AS place,
           try_cast(arg_max(entry.value::VARCHAR, entry.id) AS DOUBLE) AS importance
    FROM $readable_exports, json_each(document, '$.metrics.feature_importances') AS entry
    GROUP BY export_id, feature
)
SELECT export_id, feature, importance,
       (row_number() OVER (PARTITION BY export_id ORDER BY importance DESC, place))::INTEGER AS importance_rank
FROM entries
WHERE importance IS NOT NULL
