"""Queries that fit, validate and apply the hotspot model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.models import clusters, evaluation, validation
from driftline.models.features import ROLLING_CURRENT_COLUMN, training_features
from driftline.models.forecast import forecast_next_month
from driftline.models.hotspot import importance_table
from driftline.plans import ingest, training
from driftline.plans.end_to_end import readings_to_dashboards, readings_to_risk
from driftline.plans.hotspot_map import map_hotspots
from driftline.queries.ingest import fused_training_table
from driftline.runtime import run_concurrently, new_scratch_path, scratch_scope
from driftline.schemas import CONCENTRATION, POSITION_COLUMNS
from driftline.sources.releases import MONTH_COLUMN
from driftline.sources.tables import load_table, table_path
from driftline.sources.trawls import accepted_samples, parse_features

_RESULT_COLUMNS = (ROLLING_CURRENT_COLUMN, "hotspot", "cluster_label", "prediction")


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sensor_readings")


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_features(_load_readings(spark, data_dir))


def hotspot_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the two-stage model, and return per-reading predictions with the model metrics."""
    release = training.train_hotspot_model(
        _load_readings(spark, data_dir), new_scratch_path(spark, "hotspot-model")
    )
    metrics = release.read("metrics").first().asDict()
    metric_cols = [
        F.lit(value).cast("double").alias(name) for name, value in metrics.items()
    ]
    return release.read("predictions").select(
        "reading_id", CONCENTRATION, *_RESULT_COLUMNS, *metric_cols
    )


def readings_to_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw readings to risk zones and return each zone's risk and model outputs."""
    path = table_path(data_dir, "sensor_readings")
    return readings_to_risk(
        spark, path, new_scratch_path(spark, "readings-to-risk")
    ).read("zones")


def readings_to_dashboards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw readings to both dashboards and return their KPIs as a single row."""
    path = table_path(data_dir, "sensor_readings")
    return readings_to_dashboards(
        spark, path, new_scratch_path(spark, "readings-to-dashboards")
    ).read("headline")


@scratch_scope()
def raw_sources_to_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hotspots for every cell and day covered by buoy, NetCDF granule or expedition data."""
    read_table = partial(load_table, spark, data_dir)
    sources = run_concurrently(
        spark,
        lambda: ingest.build_buoy_source(
            read_table("buoy_reports"), read_table("buoy_archive")
        ),
        lambda: ingest.build_granule_source(read_table("satellite_granules")),
        lambda: ingest.build_sample_source(read_table("trawl_samples")),
    )
    site_tables = read_table("coast_points"), read_table("river_mouths")
    release = map_hotspots(
        ingest.RawSources(*sources),
        *site_tables,
        new_scratch_path(spark, "hotspot-map"),
    )
    return release.read("predictions").drop(*POSITION_COLUMNS, MONTH_COLUMN)


def fused_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model on fused buoy, satellite and expedition data and return predictions per cell and day."""
    readings = fused_training_table(spark, data_dir)
    release = training.train_hotspot_model(
        readings, new_scratch_path(spark, "fused-model"), exact_labels=True
    )
    return release.read("predictions").select(
        "obs_date", *POSITION_COLUMNS, *_RESULT_COLUMNS
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features of each reading, standardised to zero mean and unit variance."""
    return training.standardise_readings(
        _load_readings(spark, data_dir), new_scratch_path(spark, "scaling")
    )


def condition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster readings by ocean conditions and return each reading's cluster and distance to its centroid."""
    return training.cluster_readings(
        _load_readings(spark, data_dir), new_scratch_path(spark, "clusters")
    )


def sample_fitted_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit clusters on a 10% sample of the readings and profile them on the full dataset."""
    return clusters.profile_sampled_clusters(_load_features(spark, data_dir))


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for k = 2 to 10 clusters and flag the best k."""
    return clusters.compare_cluster_counts(_load_features(spark, data_dir))


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked feature importances of the hotspot random forest."""
    return importance_table(
        spark, training.fit_hotspot_model(_load_readings(spark, data_dir))
    )


def future_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions for the last quarter from a model trained only on earlier readings."""
    release = training.validate_on_later_readings(
        _load_readings(spark, data_dir), new_scratch_path(spark, "holdout")
    )
    return release.read("predictions").filter("held_out").drop("held_out")


def unseen_cell_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for all readings, using cross-validation grouped by grid cell."""
    return validation.cross_validate_by_cell(_load_features(spark, data_dir))


def model_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the clustering stage and the rolling window each contribute to holdout performance."""
    return validation.compare_variants(
        validation.split_by_time(_load_features(spark, data_dir))
    )


def score_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on historical readings, then reload it to score the incoming readings."""
    history = _load_readings(spark, data_dir)
    model_path = new_scratch_path(spark, "hotspot-model")
    training.publish_model(spark, training.fit_hotspot_model(history), model_path)
    incoming = load_table(spark, data_dir, "incoming_readings")
    return training.score_readings(
        incoming, history, model_path, new_scratch_path(spark, "scores")
    ).read("scores")


def next_month_hotspot_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next month's hotspot probability for each cell and month."""
    return forecast_next_month(_load_readings(spark, data_dir))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for each historical run's cluster assignments."""
    return evaluation.silhouettes(load_table(spark, data_dir, "scored_points"))


def run_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each historical run's predictions against its labels."""
    return evaluation.confusion_counts(load_table(spark, data_dir, "scored_points"))


def prediction_trawl_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate predicted hotspots against expedition trawl samples in each zone."""
    samples = accepted_samples(
        parse_features(load_table(spark, data_dir, "trawl_samples"))
    )
    return evaluation.compare_with_samples(
        load_table(spark, data_dir, "scored_points"), samples
    )
