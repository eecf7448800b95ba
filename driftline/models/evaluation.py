"""Per-run evaluation of the cluster labels and predictions supplied with the input points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.numbers import all_finite
from driftline.models.labels import exact_threshold, exceeds_threshold
from driftline.network.cells import (
    CELL_COLUMNS,
    ZONE_SIZE,
    filter_valid_points,
    with_cell,
)
from driftline.operators.lookup import LookupTable
from driftline.runtime import checkpoint_dataframe
from driftline.schemas import CONCENTRATION, POINT_MEASURES

# Mean squared distances below this are floating-point error between identical rows.
_NOISE_FLOOR = 1e-20


def confusion_counts(points: DataFrame, by: str = "run_id") -> DataFrame:
    """Compute the confusion matrix of ``prediction`` against ``hotspot``, with accuracy, precision and recall."""
    outcomes = points.selectExpr(
        by, "prediction <=> 1 AS predicted", "hotspot <=> 1 AS actual"
    )
    counts = outcomes.groupBy(by).agg(
        F.expr("count(*) AS point_count"),
        F.expr("count_if(predicted AND actual) AS true_positives"),
        F.expr("count_if(predicted AND NOT actual) AS false_positives"),
        F.expr("count_if(NOT predicted AND actual) AS false_negatives"),
        F.expr("count_if(NOT predicted AND NOT actual) AS true_negatives"),
    )
    return counts.selectExpr(
        "*",
        "(true_positives + true_negatives) / point_count AS accuracy",
        "try_divide(true_positives, true_positives + false_positives) AS hotspot_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS hotspot_recall",
    )


def _cluster_moments(
    points: DataFrame, by: str, features: Sequence[str]
) -> LookupTable:
    """Build a per-run lookup of feature weights and ``clusters``, a list of each cluster's size, means and spread.

    A feature's weight is its inverse variance within the run, so weighting squared differences standardizes it.
    """
    agg_exprs = [
        f"{func}({name}) AS {func}_{name}"
        for name in features
        for func in ("avg", "var_pop", "min", "max")
    ]
    clusters = checkpoint_dataframe(
        points.groupBy(by, "cluster_label").agg(
            *map(F.expr, ["count(*) AS size", *agg_exprs])
        )
    )
    # Total variance is within-cluster plus between-cluster variance, so one scan is enough.
    over_run = f"OVER (PARTITION BY {by})"
    offsets = [
        f"avg_{name} - sum(size * avg_{name}) {over_run} / sum(size) {over_run} AS offset_{name}"
        for name in features
    ]
    weights = [f"""if(min(min_{name}) {over_run} = max(max_{name}) {over_run}, 0,
               try_divide(sum(size) {over_run} - 1, sum(size * (var_pop_{name} + pow(offset_{name}, 2))) {over_run}))
            AS weight_{name}""" for name in features]
    means = ", ".join(f"avg_{name}" for name in features)
    spread = " + ".join(f"weight_{name} * var_pop_{name}" for name in features)
    run_summaries = (
        clusters.selectExpr("*", *offsets)
        .selectExpr("*", *weights)
        .groupBy(by, *[f"weight_{name}" for name in features])
        .agg(
            F.expr(
                f"collect_list(struct(cluster_label, size, {means}, {spread} AS spread)) AS clusters"
            )
        )
    )
    return LookupTable(run_summaries, max_rows=clusters.count())


def silhouettes(
    points: DataFrame, by: str = "run_id", features: Sequence[str] = POINT_MEASURES
) -> DataFrame:
    """Compute the mean squared-Euclidean silhouette per cluster and per run, standardizing features within each run.

    A row's mean squared distance to a cluster is its squared distance to the centroid plus the cluster's spread.
    Rows are therefore compared with one summary per cluster, which avoids comparing them pairwise or shuffling them.
    """
    valid_points = points.filter(all_finite(*features)).select(
        by, "cluster_label", *features
    )

    def mean_distance_sql(cluster: str) -> str:
        squared_diffs = [
            f"weight_{name} * pow({name} - {cluster}.avg_{name}, 2)"
            for name in features
        ]
        return f"({cluster}.spread + {' + '.join(squared_diffs)})"

    joined = _cluster_moments(valid_points, by, features).join(valid_points, [by])
    own_cluster = "element_at(clusters, int(array_position(clusters.cluster_label, cluster_label))) AS home"
    other_distances = f"transform(clusters, c -> if(c.cluster_label = cluster_label, NULL, {mean_distance_sql('c')}))"
    distances = joined.selectExpr("*", own_cluster).selectExpr(
        by,
        "cluster_label",
        f"try_divide({mean_distance_sql('home')} * home.size, home.size - 1) AS own",
        f"array_min({other_distances}) AS other",
    )
    score = f"""CASE WHEN other IS NULL THEN NULL
                     WHEN own IS NULL OR greatest(own, other) < {_NOISE_FLOOR} THEN 0
                     ELSE (other - own) / greatest(own, other) END"""
    cluster_scores = distances.groupBy(by, "cluster_label").agg(
        F.expr("count(*) AS point_count"), F.expr(f"avg({score}) AS cluster_score")
    )
    run_window = Window.partitionBy(by)
    weighted_sum = F.expr("sum(cluster_score * point_count)").over(run_window)
    return cluster_scores.withColumn(
        "run_score", weighted_sum / F.sum("point_count").over(run_window)
    )


def predicted_hotspot_ratios(points: DataFrame, size: float = ZONE_SIZE) -> DataFrame:
    """Return the number of valid points per cell and the fraction predicted to be hotspots."""
    cells = with_cell(filter_valid_points(points), size).groupBy(*CELL_COLUMNS)
    return cells.agg(
        F.expr("count(*) AS point_count"),
        F.expr("avg(int(prediction <=> 1)) AS predicted_ratio"),
    )


def compare_with_samples(points: DataFrame, samples: DataFrame) -> DataFrame:
    """Check whether predictions and expedition samples agree on the majority hotspot label, in zones with both."""
    measured = checkpoint_dataframe(
        with_cell(samples, ZONE_SIZE).select(*CELL_COLUMNS, CONCENTRATION)
    )
    zones = measured.groupBy(*CELL_COLUMNS).agg(
        F.count("*").alias("sample_count"),
        F.avg(exceeds_threshold(F.col(CONCENTRATION), exact_threshold(measured))).alias(
            "measured_ratio"
        ),
        F.avg(CONCENTRATION).alias("measured_concentration"),
    )
    joined = predicted_hotspot_ratios(points).join(zones, list(CELL_COLUMNS))
    return joined.selectExpr(
        *CELL_COLUMNS,
        "point_count",
        "sample_count",
        "predicted_ratio",
        "measured_ratio",
        "measured_concentration",
        "(predicted_ratio >= 0.5) = (measured_ratio >= 0.5) AS agrees",
    )
