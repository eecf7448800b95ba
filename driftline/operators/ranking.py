"""Running totals and ranks over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.runtime import checkpoint_dataframe, get_parallelism


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight`` within each group, and ``group_total``.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned, and each partition is
    summed independently and offset by the group's total in preceding partitions. ``order_by`` must not have ties
    within a group, and the ``group_by`` columns must not be null.
    """
    # Range boundaries are sampled, so checkpoint to give both reads the same partitioning.
    partitioned = checkpoint_dataframe(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    range_totals = partitioned.groupBy(*group_by, "range_no").agg(
        F.sum(weight).alias("range_total")
    )
    group_window = Window.partitionBy(*group_by)
    offsets = range_totals.select(
        *group_by,
        "range_no",
        (
            F.sum("range_total").over(group_window.orderBy("range_no"))
            - F.col("range_total")
        ).alias("earlier_ranges"),
        F.sum("range_total").over(group_window).alias("group_total"),
    )
    running_window = (
        Window.partitionBy(*group_by, "range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = partitioned.withColumn(
        "in_range", F.sum(weight).over(running_window)
    ).join(offsets, [*group_by, "range_no"])
    return joined.select(
        *df.columns,
        F.expr("earlier_ranges + in_range").alias("running_total"),
        "group_total",
    )


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    size_col: str,
) -> DataFrame:
    """Add each row's 1-based rank within its group as ``rank_col`` and the group's row count as ``size_col``."""
    return with_running_total(df, group_by, order_by, F.lit(1)).withColumnsRenamed(
        {"running_total": rank_col, "group_total": size_col}
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group. A salted first pass spreads large groups across tasks."""
    top_rows = df.withColumn(
        "salt", F.pmod(F.xxhash64(*order_by), F.lit(get_parallelism(df.sparkSession)))
    )
    for partition_cols in ([*group_by, "salt"], group_by):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        top_rows = top_rows.withColumn("place", row_number).filter(
            F.col("place") <= limit
        )
    return top_rows.select(df.columns)
