"""Build a map of predicted hotspots, including unsampled areas, from raw buoy, satellite and expedition data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.models.features import (
    FIT_ROWS_PER_TASK,
    ROLLING_CURRENT_COLUMN,
    with_features,
)
from driftline.models.hotspot import HotspotModel, ModelSettings, importance_table
from driftline.models.labels import exact_threshold, exceeds_threshold
from driftline.plans.ingest import RawSources, write_fused
from driftline.reports.model_views import map_points
from driftline.runtime import run_concurrently, scratch_scope, stage_to_parquet
from driftline.schemas import CONCENTRATION, CSV_READINGS_SCHEMA
from driftline.sources.fusion import with_distances
from driftline.sources.releases import Output, Release


@scratch_scope()
def map_hotspots(
    sources: RawSources,
    coast_df: DataFrame,
    rivers_df: DataFrame,
    output_path: str,
    settings: ModelSettings = ModelSettings(),
) -> Release:
    """Fuse the sources, fit the model on the cells and days that have samples, and score every fused row.

    Publishes the fused table, the rejected rows, ``model``, ``importances``, ``predictions`` and ``map_layer``.
    Missing values are imputed as 0 for the model input only and remain null in the predictions. Rows without
    samples have a null ``hotspot`` label. If there are no samples at all, no scores are produced.
    """
    spark = coast_df.sparkSession
    with Output(spark, output_path).publish() as release:
        enriched_df = with_distances(write_fused(release, sources), coast_df, rivers_df)
        readings_df = stage_to_parquet(
            enriched_df.select(F.struct("*").alias("fused"), *CSV_READINGS_SCHEMA.names)
        )
        features_df = stage_to_parquet(
            with_features(readings_df, days=settings.window_days)
        )
        training_df = stage_to_parquet(
            features_df.filter("fused.sample_count > 0").drop("fused"),
            FIT_ROWS_PER_TASK,
        )
        model = HotspotModel.fit(
            training_df,
            exact_threshold(training_df, settings.hotspot_quantile),
            settings,
        )

        label = exceeds_threshold(F.col("fused")[CONCENTRATION], model.threshold).alias(
            "hotspot"
        )
        score_cols = "cluster_label", "probability", "prediction"
        scored_df = model.score(features_df).select(
            "fused.*", ROLLING_CURRENT_COLUMN, label, *score_cols
        )
        predictions_df = release.write("predictions", scored_df, by_month=True)
        relabelled_df = predictions_df.withColumn(
            "hotspot", F.col("prediction").cast("int")
        )
        map_layer_df = map_points(
            relabelled_df, "obs_date", "cluster_label", "probability", "prediction"
        )
        run_concurrently(
            spark,
            lambda: model.save(spark, release.path("model")),
            lambda: release.write("importances", importance_table(spark, model)),
            lambda: release.write("map_layer", map_layer_df, by_month=True),
        )
    return release
