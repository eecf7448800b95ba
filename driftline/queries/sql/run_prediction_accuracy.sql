SELECT run_id, count(*) AS point_count,
       count(*) FILTER (prediction = 1 AND hotspot = 1) AS true_positives,
       count(*) FILTER (prediction = 1 AND hotspot != 1) AS false_positives,
       count(*) FILTER (prediction != 1 AND hotspot = 1) AS false_negatives,
       count(*) FILTER (prediction != 1 AND hotspot != 1) AS true_negatives,
       avg(((prediction = 1) = (hotspot = 1))::INTEGER) AS accuracy,
       avg((hotspot = 1)::INTEGER) FILTER (prediction = 1) AS hotspot_precision,
       avg((prediction = 1)::INTEGER) FILTER (hotspot = 1) AS hotspot_recall
FROM scored_points
GROUP BY run_id
