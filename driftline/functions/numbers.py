"""Missing-value handling and rounding of floating-point columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({name}) < double('inf')"


def all_finite(*col_names: str) -> Column:
    """Check that none of the columns is null, NaN or infinite."""
    return F.expr(f"({' AND '.join(map(_is_finite_sql, col_names))}) IS TRUE")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    return F.expr(f"if({_is_finite_sql(name)}, {name}, NULL)")


def fill_non_finite_with_zero(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Replace null, NaN and infinite values in the given columns with 0."""
    return df.withColumns(
        {name: F.expr(f"if({_is_finite_sql(name)}, {name}, 0D)") for name in col_names}
    )


def replace_nan_with_null(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Replace NaN in the given columns with null, leaving infinite values unchanged."""
    return df.withColumns({name: F.expr(f"nanvl({name}, NULL)") for name in col_names})


def round_columns(df: DataFrame, decimals: Mapping[str, int]) -> DataFrame:
    """Round the given columns using decimal HALF_UP (ties away from zero), skipping any not in ``df``."""
    return df.withColumns(
        {name: F.round(name, decimals[name]) for name in df.columns if name in decimals}
    )
