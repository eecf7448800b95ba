"""The ten model features for readings, and ocean current features from buoy telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.grid import DEGREE_CELL_COLUMNS, with_degree_cell
from driftline.functions.numbers import fill_non_finite_with_zero
from driftline.functions.times import SECONDS_PER_DAY, utc_date
from driftline.operators.rolling import (
    with_daily_rolling_mean,
    with_instant_rolling_mean,
)
from driftline.runtime import repartition_small_scan, stage_to_parquet
from driftline.schemas import CSV_READINGS_SCHEMA, MEASURES, READING_NUMERIC_COLUMNS
from driftline.sources.buoys import CURRENT_VECTOR, current_speed

ROLLING_DAYS = 30
CURRENT_COLUMN = "ocean_current_velocity"
ROLLING_CURRENT_COLUMN = "rolling_30d_current"
FEATURES = (*MEASURES, "seasonal_index", ROLLING_CURRENT_COLUMN)

# Model fitting caches each partition as one block, where a row takes about ten times its size in Parquet.
FIT_ROWS_PER_TASK = 200_000


def with_row_features(readings: DataFrame) -> DataFrame:
    """Fill missing numeric values with 0 and add each reading's 1-degree cell and month (0 if the date is null)."""
    filled = fill_non_finite_with_zero(
        readings, [name for name in readings.columns if name in READING_NUMERIC_COLUMNS]
    )
    return with_degree_cell(filled).withColumn(
        "seasonal_index", F.expr("coalesce(month(obs_date), 0)")
    )


def with_features(
    readings: DataFrame, history: DataFrame | None = None, days: int = ROLLING_DAYS
) -> DataFrame:
    """Add all features. Readings in ``history`` contribute to the rolling mean current but are not returned."""
    return with_daily_rolling_mean(
        with_row_features(readings),
        DEGREE_CELL_COLUMNS,
        "obs_date",
        CURRENT_COLUMN,
        days,
        ROLLING_CURRENT_COLUMN,
        history=None if history is None else with_row_features(history),
    )


def prepare_model_input(readings: DataFrame) -> DataFrame:
    """Select the twelve model input columns and ``reading_id`` from a scan, generating the id if it is absent."""
    reading_id = (
        "reading_id"
        if "reading_id" in readings.columns
        else "monotonically_increasing_id() AS reading_id"
    )
    return repartition_small_scan(
        readings.selectExpr(reading_id, *CSV_READINGS_SCHEMA.names), FIT_ROWS_PER_TASK
    )


def training_features(readings: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Compute features for a scan of readings and stage them to Parquet, since fitting reads them many times."""
    return stage_to_parquet(
        with_features(prepare_model_input(readings), days=days), FIT_ROWS_PER_TASK
    )


def rolling_buoy_current(observations: DataFrame) -> DataFrame:
    """Compute the cell's trailing 30-day mean current speed for each cleaned buoy observation, at second precision."""
    speeds = with_degree_cell(observations, wrap=True).select(
        "report_id",
        "observed_at",
        *DEGREE_CELL_COLUMNS,
        current_speed().alias("current_speed"),
    )
    window_seconds = ROLLING_DAYS * SECONDS_PER_DAY
    return with_instant_rolling_mean(
        speeds,
        DEGREE_CELL_COLUMNS,
        "observed_at",
        "current_speed",
        window_seconds,
        ROLLING_CURRENT_COLUMN,
    )


def daily_currents(observations: DataFrame) -> DataFrame:
    """Compute the mean speed and the net current's speed and compass bearing per cell and UTC day."""
    vectors = with_degree_cell(observations.dropna(subset=CURRENT_VECTOR), wrap=True)
    # Round so that opposite currents cancel exactly and produce a null direction.
    daily = vectors.groupBy(
        *DEGREE_CELL_COLUMNS, utc_date("observed_at").alias("obs_date")
    ).agg(
        F.count("*").alias("report_count"),
        F.avg(current_speed()).alias("mean_speed"),
        F.expr("round(avg(current_east), 9) AS east"),
        F.expr("round(avg(current_north), 9) AS north"),
    )
    net_current_columns = {
        "net_speed": F.hypot("east", "north"),
        "direction_degrees": F.expr(
            "if(east = 0 AND north = 0, NULL, pmod(degrees(atan2(east, north)), 360))"
        ),
    }
    return daily.withColumns(net_current_columns).drop("east", "north")
