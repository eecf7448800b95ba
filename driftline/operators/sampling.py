"""Deterministic hash-based sampling that depends on row keys, not on row order or storage layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.operators.ranking import top_n_per_group

SAMPLE_FRACTION = 0.1
SEED = 42


def deterministic_uniform(key_cols: Sequence[str], seed: int = SEED) -> Column:
    """Hash the key to a uniform value in [0, 1). The same key and seed always give the same value."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)


def sample_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Sample each key with probability ``fraction``; rows with the same key are kept or dropped together."""
    return df.filter(deterministic_uniform(key_cols, seed) < fraction)


def sample_with_limit(
    df: DataFrame,
    key_cols: Sequence[str],
    limit: int,
    *,
    groups: Sequence[str] = (),
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return a deterministic uniform sample, deduplicated by key and capped at ``limit`` rows per group."""
    sampled_df = (
        sample_by_key(df, key_cols, fraction, seed)
        .dropDuplicates(list(key_cols))
        .withColumn("draw", deterministic_uniform(key_cols, seed))
    )
    order_cols = ["draw", *key_cols]
    limited_df = (
        top_n_per_group(sampled_df, groups, order_cols, limit)
        if groups
        else sampled_df.orderBy(*order_cols).limit(limit)
    )
    return limited_df.drop("draw")
