"""Exact quantiles without sorting the table or holding a group's values in memory.

A mergeable sketch first finds narrow bounds that are guaranteed to contain each quantile. Values outside the bounds
are then clamped, which preserves the values at the target ranks while letting nearly all rows be aggregated into
counts before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.operators.lookup import LookupTable
from driftline.operators.ranking import with_running_total

# Rank errors of the sketches. A single task merges a group's partial sketches from every input split, so they are kept
# to a few kilobytes. Table-level sketches are merged in two stages and can be more precise.
TABLE_RANK_ERROR = 0.002
GROUP_RANK_ERROR = 0.005

_NUM_TABLE_SKETCHES = 256

# Sketching is not worth the overhead for groups smaller than this.
_GROUP_SKETCH_ROW_THRESHOLD = 10_000


def approx_quantiles(
    df: DataFrame, col_name: str, probabilities: Sequence[float]
) -> list[float]:
    """Estimate quantiles within ``TABLE_RANK_ERROR`` in one pass. Return an empty list if the column has no values.

    Spark would send every split's sketch to a single task. Here they are merged into a fixed number of sketches, each
    reporting evenly spaced quantiles. The sketches and the spacing each use half of the error budget.
    """
    num_points = round(1 / TABLE_RANK_ERROR)
    grid_sql = ", ".join(str((i + 0.5) / num_points) for i in range(num_points))
    bucketed = (
        df.select(col_name)
        .dropna()
        .withColumn("sketch", F.spark_partition_id() % _NUM_TABLE_SKETCHES)
    )
    sketch = F.expr(
        f"percentile_approx({col_name}, array({grid_sql}), {2 * num_points}) AS spaced"
    )
    summaries = (
        bucketed.groupBy("sketch").agg(F.expr("count(*) AS size"), sketch).collect()
    )
    if not summaries:
        return []
    values = np.concatenate([summary.spaced for summary in summaries])
    weights = np.repeat([summary.size for summary in summaries], num_points)
    return np.quantile(
        values, probabilities, weights=weights, method="inverted_cdf"
    ).tolist()


def approx_group_quantiles(col_name: str, probabilities: Sequence[float]) -> Column:
    """Build an aggregate expression for an array of the group's quantiles, accurate to ``GROUP_RANK_ERROR``."""
    return F.percentile_approx(
        col_name, list(probabilities), round(1 / GROUP_RANK_ERROR)
    )


def _quantile_bounds(probabilities: Sequence[float], rank_error: float) -> list[float]:
    return [
        min(max(p + sign * 2 * rank_error, 0.0), 1.0)
        for p in sorted(probabilities)
        for sign in (-1, 1)
    ]


def exact_quantile(df: DataFrame, col_name: str, probability: float) -> float | None:
    """Return the smallest value whose empirical CDF is at least ``probability``, or None if there are no values."""
    values = df.select(F.col(col_name).alias("value")).dropna()
    rank_bounds = _quantile_bounds([probability], TABLE_RANK_ERROR)
    bounds = approx_quantiles(values, "value", rank_bounds)
    if not bounds:
        return None
    # The sketch may miss the true minimum and maximum, so leave those ends unbounded.
    low = bounds[0] if rank_bounds[0] > 0 else -math.inf
    high = bounds[1] if rank_bounds[1] < 1 else math.inf
    if low == high:
        return low
    clamped = F.least(F.greatest("value", F.lit(low)), F.lit(high)).alias("value")
    value_counts = (
        values.groupBy(clamped).count().withColumn("column_name", F.lit(col_name))
    )
    cumulative = with_running_total(
        value_counts, ["column_name"], ["value"], F.col("count")
    )
    return (
        cumulative.filter(f"running_total >= {probability}BD * group_total")
        .agg(F.min("value"))
        .first()[0]
    )


def interpolated_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    col_name: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute per-group percentiles, one column per entry of ``probabilities``, interpolated at ``p * (n - 1)``."""
    values = df.select(*group_by, F.col(col_name).alias("value")).dropna(subset="value")
    large_groups = LookupTable.measured(
        values.groupBy(*group_by)
        .count()
        .filter(F.col("count") >= _GROUP_SKETCH_ROW_THRESHOLD)
    )
    if large_groups.max_rows:
        rank_bounds = _quantile_bounds(list(probabilities.values()), GROUP_RANK_ERROR)
        grouped = large_groups.join(values, group_by, "left_semi").groupBy(*group_by)
        bounds = LookupTable.measured(
            grouped.agg(approx_group_quantiles("value", rank_bounds).alias("edges"))
        )
        clamp_cases = [
            f"WHEN value <= edges[{i + 1}] THEN greatest(value, edges[{i}])"
            for i in range(0, len(rank_bounds), 2)
        ]
        clamped = F.expr(
            f"CASE {' '.join(clamp_cases)} ELSE coalesce(array_max(edges), value) END"
        )
        values = bounds.join(values, group_by, "left").withColumn("value", clamped)

    cumulative = with_running_total(
        values.groupBy(*group_by, "value").count(), group_by, ["value"], F.col("count")
    )

    def interpolate(probability: float) -> Column:
        position = f"((group_total - 1) * {probability}D)"
        lower, upper = (
            f"min(if(running_total > {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")

    return cumulative.groupBy(*group_by).agg(
        *[interpolate(p).alias(alias) for alias, p in probabilities.items()]
    )
