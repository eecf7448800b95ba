WITH finite AS (
    SELECT run_id, cluster_label, sea_surface_temperature AS x1, salinity AS x2, wind_speed AS x3,
           ocean_current_velocity AS x4
    FROM scored_points
    WHERE isfinite(x1) AND isfinite(x2) AND isfinite(x3) AND isfinite(x4)
), scaled AS (
    SELECT row_number() OVER () AS row_no, run_id, cluster_label,
           coalesce((COLUMNS('^x.') - avg(COLUMNS('^x.')) OVER run)
                    / nullif(stddev_samp(COLUMNS('^x.')) OVER run, 0), 0) AS "\0"
    FROM finite
    WINDOW run AS (PARTITION BY run_id)
), to_clusters AS (
    SELECT p.row_no, run_id, p.cluster_label, q.cluster_label AS other,
           avg((p.x1 - q.x1) ** 2 + (p.x2 - q.x2) ** 2 + (p.x3 - q.x3) ** 2 + (p.x4 - q.x4) ** 2)
               FILTER (p.row_no != q.row_no) AS mean
    FROM scaled AS p JOIN scaled AS q USING (run_id)
    GROUP BY ALL
), scores AS (
    SELECT run_id, cluster_label,
           min(mean) FILTER (other = cluster_label) AS a, min(mean) FILTER (other != cluster_label) AS b,
           if(b IS NULL, NULL, if(a IS NULL OR a = b, 0, (b - a) / greatest(a, b))) AS score
    FROM to_clusters
    GROUP BY row_no, run_id, cluster_label
)
SELECT run_id, cluster_label, count(*) AS point_count, avg(score) AS cluster_score,
       sum(sum(score)) OVER (PARTITION BY run_id) / sum(count(*)) OVER (PARTITION BY run_id) AS run_score
FROM scores
GROUP BY run_id, cluster_label
