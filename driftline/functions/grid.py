"""Latitude/longitude grid helpers. Coordinates are not wrapped by default, and -0.0 is normalised to 0.0."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEGREE_CELL_COLUMNS = ("grid_lat", "grid_lon")


def cell_centre(col_name: str, cell_size: float | str) -> Column:
    """Round to the nearest multiple of ``cell_size`` (a number or a column name), with ties to even."""
    return F.expr(f"rint({col_name} / double({cell_size})) * double({cell_size}) + 0D")


def round_to_degree(name: str) -> Column:
    """Round the named column to the nearest whole degree, with ties away from zero.

    Equivalent to ``round(x, 0)``, which is several times slower because it converts through a decimal string.
    """
    return F.expr(
        f"if(abs({name} - rint({name})) = 0.5D, {name} + signum({name}) * 0.5D, rint({name})) + 0D"
    )


def with_degree_cell(df: DataFrame, *, wrap: bool = False) -> DataFrame:
    """Add each row's 1-degree cell as ``grid_lat`` and ``grid_lon``; ``wrap`` maps cell longitude 180 to -180."""
    longitude = round_to_degree("longitude")
    if wrap:
        longitude = F.when(longitude == 180, -180.0).otherwise(longitude)
    return df.withColumns(
        {"grid_lat": round_to_degree("latitude"), "grid_lon": longitude}
    )


def block_index(col_name: str, block_size: float, offset: float = 0.0) -> Column:
    """Return the index of the block of width ``block_size`` that contains the value plus ``offset``.

    Extreme values are clamped to the outermost blocks so that arithmetic on the index cannot overflow.
    """
    return F.expr(
        f"floor(least(greatest(({col_name} + double({offset})) / double({block_size}), -1e15), 1e15))"
    )


def cell_label(lat_col: str, lon_col: str, cell_size: float) -> Column:
    """Format a cell label such as ``-30.0_5.0``, with as many decimal places as ``cell_size`` (at least one)."""
    decimals = max(1, -Decimal(str(cell_size)).as_tuple().exponent)
    return F.format_string(f"%.{decimals}f_%.{decimals}f", lat_col, lon_col)
