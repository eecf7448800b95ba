"""Resumable full-dataset pipeline from raw readings through both model layers to ranked risk zones and dashboards.

Each stage publishes to ``<output>/<stage>``, labelled with a hash of its dependencies. A rerun skips a stage if and
only if its latest published release has that label, so changed inputs or settings recompute only the affected stages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from driftline.models.evaluation import predicted_hotspot_ratios
from driftline.models.features import (
    FIT_ROWS_PER_TASK,
    prepare_model_input,
    with_features,
)
from driftline.models.hotspot import HotspotModel, ModelSettings
from driftline.models.labels import estimated_threshold
from driftline.network.cells import CELL_COLUMNS, grid_cells
from driftline.network.graph import NetworkSettings, build_network
from driftline.network.risk import RiskSettings
from driftline.plans.dashboards import (
    publish_network_dashboard,
    publish_training_dashboard,
)
from driftline.plans.network_risk import write_network_results
from driftline.plans.training import write_model_results
from driftline.runtime import run_concurrently, scratch_scope, stage_to_parquet
from driftline.sources.csv_files import read_readings
from driftline.sources.releases import Output, Release
from driftline.sources.tables import fingerprint_files

_NETWORK_CARDS = (
    *(
        "total_nodes",
        "total_edges",
        "critical_zones",
        "high_risk_zones",
        "graph_communities",
        "bridge_count",
    ),
    *(
        "avg_path_length",
        "graph_density",
        "top_risk_node",
        "top_influence_node",
        "top_bridge_node",
    ),
)


def _run_stage(
    output: Output, dependencies: tuple, build: Callable[[Release], object]
) -> Release:
    dependency_hash = hashlib.sha256(repr(dependencies).encode()).hexdigest()[:16]
    releases = output.releases()
    if releases and releases[-1].label == dependency_hash:
        return releases[-1]
    with output.publish(dependency_hash) as release:
        build(release)
    return release


@scratch_scope()
def _fit_model(features: Release, settings: ModelSettings, release: Release) -> None:
    features_df = stage_to_parquet(features.read("features"), FIT_ROWS_PER_TASK)
    model = HotspotModel.fit(
        features_df,
        estimated_threshold(features_df, settings.hotspot_quantile),
        settings,
    )
    model.save(release.spark, release.path("model"))


def _predict(features: Release, model: Release, release: Release) -> None:
    write_model_results(
        release,
        HotspotModel.load(release.spark, model.path("model")),
        features.read("features"),
    )


def _rank_zones(
    predictions_release: Release,
    settings: NetworkSettings,
    risk: RiskSettings,
    release: Release,
) -> None:
    points_df = predictions_release.read("predictions")
    threshold = predictions_release.read("metrics").first()["hotspot_threshold"]
    network = build_network(grid_cells(points_df, settings.cell_size), settings)
    nodes_df = write_network_results(release, network, risk, single_file=False).nodes
    ranked_df = network.nodes.join(
        nodes_df.select(*CELL_COLUMNS, "node_id", "spread_risk_score", "risk_tier"),
        list(CELL_COLUMNS),
    )
    zones_df = ranked_df.join(
        predicted_hotspot_ratios(points_df, settings.cell_size).drop("point_count"),
        list(CELL_COLUMNS),
    ).select(
        "node_id",
        "point_count",
        "avg_concentration",
        "spread_risk_score",
        "risk_tier",
        F.lit(threshold).cast("double").alias("hotspot_threshold"),
        "hotspot_ratio",
        "predicted_ratio",
        "cluster_label",
    )
    release.write("zones", zones_df)


def readings_to_risk(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    csv: bool = False,
    model_settings: ModelSettings = ModelSettings(),
    network_settings: NetworkSettings = NetworkSettings(),
    risk_settings: RiskSettings = RiskSettings(),
) -> Release:
    """Run any missing or stale stages and return the final release, with the network results and ``zones``."""
    readings_df = read_readings(spark, input_path, csv=csv)
    features_release = _run_stage(
        Output(spark, f"{output}/features"),
        (fingerprint_files(spark, input_path), model_settings.window_days),
        lambda release: release.write(
            "features",
            with_features(
                prepare_model_input(readings_df), days=model_settings.window_days
            ),
        ),
    )
    model_release = _run_stage(
        Output(spark, f"{output}/model"),
        (features_release.name, model_settings),
        lambda release: _fit_model(features_release, model_settings, release),
    )
    predictions_release = _run_stage(
        Output(spark, f"{output}/predictions"),
        (model_release.name,),
        lambda release: _predict(features_release, model_release, release),
    )
    return _run_stage(
        Output(spark, f"{output}/network"),
        (predictions_release.name, network_settings, risk_settings),
        lambda release: _rank_zones(
            predictions_release, network_settings, risk_settings, release
        ),
    )


def readings_to_dashboards(
    spark: SparkSession, input_path: str, output: str, **settings: Any
) -> Release:
    """Run ``readings_to_risk`` with the given settings and publish both dashboards from its stored results.

    They are published to ``<output>/model-dashboard`` and ``<output>/network-dashboard``. The returned release
    contains a ``headline`` table that combines their metrics in one row, or is empty if there are no zones.
    """
    readings_to_risk(spark, input_path, output, **settings)
    training_release = Output(spark, f"{output}/predictions").current()
    model_dashboard, network_dashboard = run_concurrently(
        spark,
        lambda: publish_training_dashboard(
            training_release, f"{output}/model-dashboard"
        ),
        lambda: publish_network_dashboard(
            spark,
            lambda: training_release.read("predictions"),
            output,
            f"{output}/network-dashboard",
        ),
    )
    headline_df = model_dashboard.read("headline")
    metric_literals = [
        F.lit(value).cast(dtype).alias(name)
        for (name, dtype), value in zip(headline_df.dtypes, headline_df.first())
    ]
    with Output(spark, f"{output}/headline").publish() as release:
        release.write(
            "headline",
            network_dashboard.read("summary").select(*metric_literals, *_NETWORK_CARDS),
        )
    return release
