"""Map layers, aggregates and KPIs for the model dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.geo import (
    TIE_TOLERANCE_KM,
    great_circle_km,
    is_valid_position,
    unit_vector,
)
from driftline.functions.numbers import all_finite, finite_or_null
from driftline.functions.parsing import to_json_with_nulls, lookup_value
from driftline.operators.sampling import sample_with_limit
from driftline.schemas import CONCENTRATION, FILE_COLUMN_NAMES, POSITION_COLUMNS
from driftline.sources.exports import hotspot_count, point_object

# Cluster styles and display names. Names are mapped from cluster labels, not derived from point coordinates.
CLUSTER_COLORS = {0: "#3498db", 1: "#e74c3c", 2: "#2ecc71", 3: "#f1c40f", 4: "#9b59b6"}
OTHER_COLOR = "#ffffff"
CLUSTER_NAMES = {
    0: "North Pacific",
    1: "North Atlantic",
    2: "South Pacific",
    3: "South Atlantic",
    4: "Indian Ocean",
}
OTHER_NAME = "Unknown"
HOTSPOT_MARKER_SIZE = 150000
DEFAULT_MARKER_SIZE = 15000

# Latitude and longitude of the centres of the five subtropical gyres.
GYRE_CENTRES = {
    "North Pacific": (35, -140),
    "South Pacific": (-30, -120),
    "North Atlantic": (30, -40),
    "South Atlantic": (-30, -20),
    "Indian Ocean": (-25, 80),
}

# Maximum number of points in an export document.
MAP_SAMPLE_LIMIT = 2_000


def map_points(points: DataFrame, *key_cols: str) -> DataFrame:
    """Return the points with finite coordinates, coloured by cluster and sized by hotspot label."""
    return points.filter(all_finite(*POSITION_COLUMNS)).select(
        *key_cols,
        *POSITION_COLUMNS,
        lookup_value("cluster_label", CLUSTER_COLORS, OTHER_COLOR).alias("color"),
        lookup_value("hotspot", {1: HOTSPOT_MARKER_SIZE}, DEFAULT_MARKER_SIZE).alias(
            "marker_size"
        ),
    )


def cluster_counts(points: DataFrame, *group_cols: str) -> DataFrame:
    """Return the point count, hotspot count and mean concentration per cluster name."""
    return points.groupBy(
        *group_cols,
        lookup_value("cluster_label", CLUSTER_NAMES, OTHER_NAME).alias("cluster_name"),
    ).agg(
        F.expr("count(*) AS total"),
        F.expr("count_if(hotspot = 1) AS hotspots"),
        F.avg(finite_or_null(CONCENTRATION)).alias("avg_conc"),
    )


def gyre_agreement(points: DataFrame) -> DataFrame:
    """Cross-tabulate points by cluster and nearest gyre, with each count's share of its cluster and gyre totals."""
    distance_cols = {gyre: f"km_{i}" for i, gyre in enumerate(GYRE_CENTRES)}
    valid_points = points.filter(is_valid_position()).withColumns(unit_vector())
    for gyre, (lat, lon) in GYRE_CENTRES.items():
        with_gyre_vector = valid_points.withColumns(
            unit_vector("gyre_", str(lat), str(lon))
        )
        valid_points = with_gyre_vector.withColumn(
            distance_cols[gyre], great_circle_km("", "gyre_")
        )
    tie_threshold = f"least({', '.join(distance_cols.values())}) + {TIE_TOLERANCE_KM}"
    when_clauses = " ".join(
        f"WHEN {name} <= {tie_threshold} THEN '{gyre}'"
        for gyre, name in distance_cols.items()
    )
    grouped = valid_points.groupBy(
        "cluster_label", F.expr(f"CASE {when_clauses} END AS gyre")
    )
    return grouped.agg(F.expr("count(*) AS point_count")).selectExpr(
        "*",
        "point_count / sum(point_count) OVER (PARTITION BY cluster_label) AS share_of_cluster",
        "point_count / sum(point_count) OVER (PARTITION BY gyre) AS share_of_gyre",
    )


def headline_figures(parsed_exports: DataFrame) -> DataFrame:
    """Return dashboard KPIs per export. Missing metrics default to 0; all KPIs are null for unreadable exports."""
    kpi_exprs = {
        "accuracy_percent": F.expr("100 * coalesce(rf_accuracy, 0)"),
        "silhouette_score": F.expr("coalesce(silhouette_score, 0)"),
        "hotspot_threshold": F.expr("coalesce(hotspot_threshold, 0)"),
        "point_count": F.expr("bigint(size(points))"),
        "hotspot_count": hotspot_count(),
    }
    kpi_cols = [
        F.when(F.col("readable"), expr).alias(name) for name, expr in kpi_exprs.items()
    ]
    return parsed_exports.select("export_id", "readable", *kpi_cols)


def build_sample_documents(
    points: DataFrame, limit: int = MAP_SAMPLE_LIMIT
) -> DataFrame:
    """Build a JSON export per run with its accuracy over all distinct points and up to ``limit`` sampled points."""
    distinct_points = points.select(
        "run_id", "point_id", "prediction", "hotspot"
    ).distinct()
    run_metrics = distinct_points.groupBy("run_id").agg(
        F.expr("count(*) AS run_points"),
        F.expr("struct(avg(int(prediction = hotspot)) AS rf_accuracy) AS metrics"),
    )
    samples_by_run = sample_with_limit(
        points, ["point_id"], limit, groups=["run_id"]
    ).groupBy("run_id")
    point_arrays = samples_by_run.agg(
        F.sort_array(F.collect_list(point_object())).alias("points")
    )
    documents = run_metrics.join(point_arrays, "run_id", "left").withColumn(
        "points", F.expr("coalesce(points, array())")
    )
    return documents.select(
        "run_id",
        "run_points",
        F.expr("bigint(size(points)) AS sample_points"),
        to_json_with_nulls(F.struct("metrics", "points")).alias("document_json"),
    )


def build_export_document(
    predictions: DataFrame,
    key_cols: list[str],
    metrics: dict[str, float | None],
    importances: dict[str, float],
) -> DataFrame:
    """Return one ``document_json`` row with model metrics, feature importances and a capped sample of predictions."""
    importances_struct = F.struct(
        *[
            F.lit(value).alias(FILE_COLUMN_NAMES.get(name, name))
            for name, value in importances.items()
        ]
    )
    metric_cols = [
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    ]
    document = F.struct(
        F.struct(*metric_cols, importances_struct.alias("feature_importances")).alias(
            "metrics"
        ),
        F.collect_list(point_object()).alias("points"),
    )
    return sample_with_limit(predictions, key_cols, MAP_SAMPLE_LIMIT).agg(
        to_json_with_nulls(document).alias("document_json")
    )
