"""Jobs that publish the tables for the model dashboard, the network dashboard and the written report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.plans.network_risk import analyse_points, read_network_results
from driftline.reports import figures, model_views, network_views
from driftline.runtime import scratch_scope, stage_to_parquet
from driftline.sources.exports import (
    export_points,
    parse_documents,
    ranked_importances,
    read_export_files,
)
from driftline.sources.releases import Output, Release, find_published_release


@scratch_scope()
def publish_model_dashboard(documents_df: DataFrame, output_path: str) -> Release:
    """Publish each export's ``headline``, ``map_points``, ``importances`` and ``cluster_counts``."""
    parsed_df = stage_to_parquet(parse_documents(documents_df))
    points_df = export_points(parsed_df)
    with Output(documents_df.sparkSession, output_path).publish() as release:
        release.write_all(
            headline=model_views.headline_figures(parsed_df),
            map_points=model_views.map_points(points_df, "export_id", "point_no"),
            importances=ranked_importances(parsed_df),
            cluster_counts=model_views.cluster_counts(points_df, "export_id"),
        )
    return release


def publish_training_dashboard(training_release: Release, output_path: str) -> Release:
    """Publish the model dashboard for a training run. Only the map is sampled; all metrics use the full dataset."""
    document_df = parse_documents(
        read_export_files(training_release.spark, training_release.path("document"))
    )
    predictions_df = training_release.read("predictions")
    metrics = {
        name: F.lit(value).cast("double")
        for name, value in training_release.read("metrics").first().asDict().items()
    }
    counts_df = predictions_df.selectExpr(
        "count(*) AS point_count", "count_if(hotspot = 1) AS hotspot_count"
    )
    accuracy = {"accuracy_percent": 100 * metrics.pop("rf_accuracy")}
    with Output(training_release.spark, output_path).publish() as release:
        release.write_all(
            headline=counts_df.withColumns(metrics | accuracy),
            map_points=model_views.map_points(export_points(document_df), "point_no"),
            importances=ranked_importances(document_df).drop("export_id"),
            cluster_counts=model_views.cluster_counts(predictions_df),
        )
    return release


def publish_network_dashboard(
    spark: SparkSession,
    read_points: Callable[[], DataFrame],
    network_path: str,
    output_path: str,
) -> Release:
    """Publish the network dashboard's cards, maps and lists from the results at ``network_path``.

    The points are read and analysed first only if no results have been published there.
    """
    network_release = find_published_release(
        spark, network_path, "nodes", "network"
    ) or analyse_points(read_points(), network_path)
    summary_df, nodes_df, edges_df = read_network_results(network_release)
    with Output(spark, output_path).publish() as release:
        release.write_all(
            summary=summary_df,
            headline=network_views.headline_figures(summary_df, nodes_df),
            map_nodes=network_views.map_nodes(nodes_df),
            map_edges=network_views.map_edges(edges_df),
            top_influence=network_views.top_influence(nodes_df),
            top_corridors=network_views.top_corridors(nodes_df),
            tier_counts=network_views.tier_counts(nodes_df),
            alerts=network_views.top_alerts(nodes_df),
            report_figures=figures.network_figures(summary_df),
        )
    return release


@scratch_scope()
def publish_report_figures(documents_df: DataFrame, output_path: str) -> Release:
    """Publish each export's ``figures`` for the written report and its ranked ``importances``."""
    parsed_df = stage_to_parquet(parse_documents(documents_df))
    with Output(documents_df.sparkSession, output_path).publish() as release:
        release.write_all(
            figures=figures.model_figures(parsed_df),
            importances=ranked_importances(parsed_df),
        )
    return release


def publish_map_samples(points_df: DataFrame, output_path: str) -> Release:
    """Publish each run's size-limited map sample to the ``samples`` table and as one file per run in ``documents``."""
    spark = points_df.sparkSession
    with Output(spark, output_path).publish() as release:
        samples_df = release.write(
            "samples", model_views.build_sample_documents(points_df)
        )
        documents_df = samples_df.select("run_id", "document_json").repartition(
            "run_id"
        )
        documents_df.write.partitionBy("run_id").text(release.path("documents"))
    return release
