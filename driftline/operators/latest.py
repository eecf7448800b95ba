"""Deduplication to the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values for each ``key``.

    Uses an aggregation, so keys with many versions are reduced map-side before the shuffle.
    """
    values = F.struct(*[name for name in df.columns if name not in key])
    latest = df.groupBy(*key).agg(F.max_by(values, F.struct(*order_by)).alias("latest"))
    return latest.select(*key, "latest.*").select(df.columns)


def filter_newer_than_stored(
    df: DataFrame, stored: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return rows whose key is absent from ``stored`` or whose ``order_by`` values exceed the latest stored version."""
    stored_versions = stored.groupBy(*key).agg(
        F.max(F.struct(*order_by)).alias("stored_version")
    )
    joined = df.join(stored_versions, list(key), "left")
    is_newer = F.col("stored_version").isNull() | (
        F.struct(*order_by) > F.col("stored_version")
    )
    return joined.filter(is_newer).select(df.columns)
