"""Queries that sample, label, profile and derive features from the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.grid import DEGREE_CELL_COLUMNS
from driftline.functions.numbers import replace_nan_with_null
from driftline.models import features, labels
from driftline.operators.sampling import sample_by_key
from driftline.reports import profiles
from driftline.schemas import CONCENTRATION, POSITION_COLUMNS
from driftline.sources.buoys import CURRENT_VECTOR, latest_reports
from driftline.sources.tables import load_table


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sensor_readings")


def _load_buoy_currents(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_reports(load_table(spark, data_dir, "buoy_reports"), CURRENT_VECTOR)


def readings_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each numeric column and the effect of zero imputation on its mean."""
    return profiles.quality_profile(_load_readings(spark, data_dir))


def readings_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the readings, deduplicated by ``reading_id``."""
    numeric_cols = (*POSITION_COLUMNS, CONCENTRATION)
    readings = _load_readings(spark, data_dir).select(
        "reading_id", "station_id", "obs_date", *numeric_cols
    )
    return replace_nan_with_null(
        sample_by_key(readings, ["reading_id"]), numeric_cols
    ).dropDuplicates(["reading_id"])


def reading_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's ten model features, grid cell and imputed concentration."""
    features_df = features.with_features(_load_readings(spark, data_dir))
    return features_df.select(
        "reading_id",
        "obs_date",
        *DEGREE_CELL_COLUMNS,
        *features.FEATURES,
        CONCENTRATION,
    )


def hotspot_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 75th percentile of concentration and count the readings above it."""
    readings = _load_readings(spark, data_dir)
    threshold = labels.estimated_threshold(readings)
    return labels.with_hotspot(readings, threshold).agg(
        F.expr("count(*) AS row_count"),
        F.lit(threshold).cast("double").alias("hotspot_threshold"),
        F.expr("count_if(hotspot = 1) AS hotspot_count"),
    )


def hotspot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading using the exact 75th percentile so that the labels are reproducible."""
    readings = _load_readings(spark, data_dir)
    threshold = labels.exact_threshold(readings)
    return labels.with_hotspot(readings, threshold).select(
        "reading_id",
        CONCENTRATION,
        F.lit(threshold).cast("double").alias("hotspot_threshold"),
        "hotspot",
    )


def seasonal_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise concentration and hotspot ratio by zone and month of year."""
    return profiles.seasonal_profile(_load_readings(spark, data_dir))


def zone_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each zone's median concentration and local hotspot threshold."""
    return profiles.zone_quantiles(_load_readings(spark, data_dir))


def monthly_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of reporting stations and fine-grid cells per month."""
    return profiles.monthly_coverage(_load_readings(spark, data_dir))


def buoy_rolling_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day rolling current for each buoy observation's cell, with second-precision window bounds."""
    return features.rolling_buoy_current(_load_buoy_currents(spark, data_dir))


def current_speed_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily current speed and direction per cell from buoy telemetry."""
    return features.daily_currents(_load_buoy_currents(spark, data_dir))
