"""Hotspot labels: a reading is a hotspot if its concentration is in the top quartile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import fill_non_finite_with_zero
from driftline.operators.quantiles import approx_quantiles, exact_quantile
from driftline.schemas import CONCENTRATION

HOTSPOT_QUANTILE = 0.75


def estimated_threshold(
    readings: DataFrame, quantile: float = HOTSPOT_QUANTILE
) -> float | None:
    """Estimate the hotspot threshold with a single-pass quantile sketch.

    Missing concentrations count as 0. Returns None for empty input.
    """
    estimates = approx_quantiles(
        fill_non_finite_with_zero(readings, [CONCENTRATION]), CONCENTRATION, [quantile]
    )
    return estimates[0] if estimates else None


def exact_threshold(
    readings: DataFrame, quantile: float = HOTSPOT_QUANTILE
) -> float | None:
    """Return the exact nearest-rank quantile of the concentrations. The result is deterministic."""
    return exact_quantile(
        fill_non_finite_with_zero(readings, [CONCENTRATION]), CONCENTRATION, quantile
    )


def exceeds_threshold(value: Column, threshold: float | None) -> Column:
    """Return 1 if the value is strictly above the threshold, 0 if not, and null if either is missing."""
    return (value > F.lit(threshold).cast("double")).cast("int")


def with_hotspot(readings: DataFrame, threshold: float | None) -> DataFrame:
    """Fill missing concentrations with 0 and add the ``hotspot`` label."""
    return fill_non_finite_with_zero(readings, [CONCENTRATION]).withColumn(
        "hotspot", exceeds_threshold(F.col(CONCENTRATION), threshold)
    )
