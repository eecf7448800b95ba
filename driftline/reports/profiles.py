"""Profiles of the readings: data quality, seasonality, local thresholds and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import all_finite, finite_or_null
from driftline.models.features import with_row_features
from driftline.models.labels import HOTSPOT_QUANTILE, exact_threshold, with_hotspot
from driftline.network.cells import CELL_COLUMNS, FINE_SIZE, ZONE_SIZE, with_cell
from driftline.operators.quantiles import (
    approx_group_quantiles,
    interpolated_percentiles,
)
from driftline.runtime import run_concurrently
from driftline.schemas import CONCENTRATION, POSITION_COLUMNS, READING_NUMERIC_COLUMNS

# HyperLogLog (HLL) with 2 ** 15 registers estimates distinct counts with a standard error of 0.6%.
_SKETCH_PRECISION_BITS = 15
_SKETCH_SALT_BUCKETS = 256


def quality_profile(
    readings: DataFrame, columns: Sequence[str] = READING_NUMERIC_COLUMNS
) -> DataFrame:
    """Profile each column's missing values and the effect of zero imputation on its mean, in a single scan."""
    finite_df = readings.withColumns(
        {f"finite_{name}": finite_or_null(name) for name in columns}
    )
    profile_structs = [
        F.expr(f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count(*) - count({name}) AS null_count,
            count_if(isnan({name})) AS nan_count,
            count_if({name} = 0) AS zero_count,
            count_if({name} < 0) AS negative_count,
            min(finite_{name}) AS min_value,
            max(finite_{name}) AS max_value,
            try_divide(sum(finite_{name}), count(finite_{name})) AS mean_value,
            coalesce(try_divide(sum(finite_{name}), count(*)), 0) AS filled_mean)""")
        for name in columns
    ]
    return finite_df.agg(F.array(*profile_structs).alias("profiles")).select(
        F.inline("profiles")
    )


def seasonal_profile(readings: DataFrame) -> DataFrame:
    """Compute concentration statistics (mean, exact median and p80) and hotspot ratio by zone and month of year."""
    group_cols = [*CELL_COLUMNS, "seasonal_index"]
    zone_readings = with_cell(
        with_row_features(
            readings.select("obs_date", *POSITION_COLUMNS, CONCENTRATION)
        ),
        ZONE_SIZE,
    )
    quantiles = {"median_concentration": 0.5, "p80_concentration": 0.8}
    threshold, percentiles_df = run_concurrently(
        readings.sparkSession,
        lambda: exact_threshold(readings),
        lambda: interpolated_percentiles(
            zone_readings, group_cols, CONCENTRATION, quantiles
        ),
    )
    grouped = with_hotspot(zone_readings, threshold).groupBy(group_cols)
    stats_df = grouped.agg(
        F.count("*").alias("reading_count"),
        F.avg(CONCENTRATION).alias("avg_concentration"),
        F.avg("hotspot").alias("hotspot_ratio"),
    )
    return stats_df.join(percentiles_df, group_cols).select(
        *group_cols, "reading_count", "avg_concentration", *quantiles, "hotspot_ratio"
    )


def zone_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate each zone's median concentration and local hotspot threshold from one mergeable quantile sketch."""
    by_zone = with_cell(
        readings.filter(all_finite(*POSITION_COLUMNS, CONCENTRATION)), ZONE_SIZE
    ).groupBy(*CELL_COLUMNS)
    quantiles = approx_group_quantiles(CONCENTRATION, [0.5, HOTSPOT_QUANTILE])
    return by_zone.agg(
        F.count("*").alias("reading_count"),
        quantiles[0].alias("median_concentration"),
        quantiles[1].alias("local_threshold"),
    )


def monthly_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct stations and fine-grid cells per calendar month, plus the cumulative distinct cell count.

    HLL sketches are merged with a salted two-stage aggregation so that no task receives one from every input split.
    The cumulative count unions the monthly sketches, so its window has only one row per month.
    """
    cell_readings = with_cell(
        readings.filter("obs_date IS NOT NULL").filter(all_finite(*POSITION_COLUMNS)),
        FINE_SIZE,
    )
    salt = F.expr(f"spark_partition_id() % {_SKETCH_SALT_BUCKETS}")
    salted_readings = cell_readings.withColumns(
        {"month_start": F.trunc("obs_date", "month"), "salt": salt}
    )
    partial_sketches = salted_readings.groupBy("month_start", "salt").agg(
        F.count("*").alias("reading_count"),
        F.hll_sketch_agg("station_id", _SKETCH_PRECISION_BITS).alias("stations"),
        F.hll_sketch_agg(F.xxhash64(*CELL_COLUMNS), _SKETCH_PRECISION_BITS).alias(
            "cells"
        ),
    )
    monthly_sketches = partial_sketches.groupBy("month_start").agg(
        F.sum("reading_count").alias("reading_count"),
        *[
            F.hll_union_agg(sketch_col).alias(sketch_col)
            for sketch_col in ("stations", "cells")
        ],
    )
    return monthly_sketches.selectExpr(
        "month_start",
        "reading_count",
        "hll_sketch_estimate(stations) AS station_count",
        "hll_sketch_estimate(cells) AS cell_count",
        "hll_sketch_estimate(hll_union_agg(cells) OVER (ORDER BY month_start)) AS cumulative_cell_count",
    )
