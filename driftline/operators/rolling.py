"""Rolling time windows that avoid skew by never sending all rows of a hot cell to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from driftline.functions.times import MICROS_PER_SECOND, time_slot
from driftline.operators.lookup import LookupTable
from driftline.runtime import stage_to_parquet

# Outside the window range of any real date, so rows with a null date are only averaged with each other.
_NULL_DATE_SENTINEL = -(2**40)

# Target rows per task for the join to the daily means. Each task sorts its rows in memory.
JOIN_ROWS_PER_TASK = 500_000


def epoch_day(date_col: str) -> Column:
    """Return the days since the Unix epoch, mapping null dates to a sentinel value."""
    return F.coalesce(F.unix_date(date_col).cast("long"), F.lit(_NULL_DATE_SENTINEL))


def trailing_days_window(
    group_cols: Sequence[str], day_col: Column | str, days: int
) -> WindowSpec:
    """Return a window over the current and ``days`` preceding days, for a table with one row per group and day."""
    return Window.partitionBy(*group_cols).orderBy(day_col).rangeBetween(-days, 0)


def with_daily_rolling_mean(
    df: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    value_col: str,
    days: int,
    output_col: str,
    *,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add the per-group rolling mean of ``value_col`` over each row's date and the ``days`` preceding days.

    Rows in ``history`` contribute to the mean but are not returned. The window runs over daily aggregates, so its
    size is bounded by the number of days; the result is attached to the input rows with an equi-join.
    """
    values_df = df.select(*group_cols, date_col, value_col)
    if history is not None:
        values_df = values_df.unionByName(
            history.select(*group_cols, date_col, value_col)
        )
    daily_df = values_df.groupBy(*group_cols, epoch_day(date_col).alias("day_no")).agg(
        F.sum(value_col).alias("day_sum"), F.count(value_col).alias("day_count")
    )
    window = trailing_days_window(group_cols, "day_no", days)
    mean = F.try_divide(F.sum("day_sum").over(window), F.sum("day_count").over(window))
    mean_lookup = LookupTable.measured(
        daily_df.select(*group_cols, "day_no", "day_count", mean.alias(output_col))
    )
    keyed_df = df.withColumn("day_no", epoch_day(date_col))
    joined_df = mean_lookup.join(
        keyed_df,
        [*group_cols, "day_no"],
        "left",
        counted_in="day_count",
        rows_per_task=JOIN_ROWS_PER_TASK,
    )
    return joined_df.select(*df.columns, output_col)


def with_instant_rolling_mean(
    df: DataFrame,
    group_cols: Sequence[str],
    timestamp_col: str,
    value_col: str,
    seconds: int,
    output_col: str,
    *,
    slots: int = 240,
) -> DataFrame:
    """Add ``window_count`` and the mean of each group's non-null values over the trailing ``seconds``, inclusive.

    Timestamps are bucketed so that a window is ``slots`` slots long. Each window consists of a partial first slot,
    the full slots in between and a partial last slot. Full slots are read from a small pre-aggregated table. For
    the partial slots, every timestamp is duplicated as an expiry event one window length later, so that each slot
    can be summed independently.
    """
    window_micros = seconds * MICROS_PER_SECOND
    if slots < 2 or window_micros % slots:
        raise ValueError("The window must divide into two or more equal slots")
    staged_df = stage_to_parquet(df.withColumn("micros", F.unix_micros(timestamp_col)))
    totals_df = staged_df.groupBy(*group_cols, "micros").agg(
        F.coalesce(F.sum(value_col), F.lit(0.0)).alias("total"),
        F.count(value_col).alias("values"),
    )
    slot = time_slot("micros", window_micros // slots).alias("slot")

    full_slots_window = (
        Window.partitionBy(*group_cols).orderBy("slot").rangeBetween(1 - slots, -1)
    )
    full_slots_df = (
        totals_df.groupBy(*group_cols, slot)
        .agg(F.sum("total").alias("total"), F.sum("values").alias("values"))
        .select(
            *group_cols,
            "slot",
            *[
                F.sum(name).over(full_slots_window).alias(f"between_{name}")
                for name in ("total", "values")
            ],
        )
    )

    exploded_df = totals_df.withColumn(
        "expiring", F.expr("explode(array(false, true))")
    )
    events_df = exploded_df.withColumn(
        "micros", F.expr(f"if(expiring, micros + {window_micros}, micros)")
    ).select("*", slot)
    slot_window = Window.partitionBy(*group_cols, "slot")
    partial_slots_df = events_df.withColumns(
        {
            f"ends_{name}": F.sum(F.expr(f"if(expiring, 0, {name})")).over(
                slot_window.orderBy("micros")
            )
            + F.sum(F.expr(f"if(expiring, {name}, 0)")).over(
                slot_window.orderBy(F.desc("micros"))
            )
            for name in ("total", "values")
        }
    ).filter("NOT expiring")

    window_totals_df = partial_slots_df.join(
        full_slots_df, [*group_cols, "slot"]
    ).selectExpr(
        *group_cols,
        "micros",
        "ends_values + coalesce(between_values, 0) AS window_count",
        "ends_total + coalesce(between_total, 0) AS window_total",
    )
    joined_df = LookupTable.measured(window_totals_df).join(
        staged_df, [*group_cols, "micros"], "left"
    )
    return joined_df.select(
        *df.columns,
        "window_count",
        F.try_divide("window_total", "window_count").alias(output_col),
    )
