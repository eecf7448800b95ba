"""Aggregation of points into grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.grid import cell_centre, cell_label
from driftline.functions.numbers import all_finite
from driftline.schemas import CONCENTRATION, POSITION_COLUMNS

ZONE_SIZE = 5.0
CELL_SIZE = 1.0
FINE_SIZE = 0.25
PYRAMID_SIZES = (ZONE_SIZE, CELL_SIZE, FINE_SIZE)

CELL_COLUMNS = ("lat", "lon")
HOTSPOT_RATIO_THRESHOLD = 0.5


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Keep points with finite coordinates and a finite, non-negative concentration."""
    return points.filter(all_finite(*POSITION_COLUMNS, CONCENTRATION)).filter(
        f"{CONCENTRATION} >= 0"
    )


def with_cell(df: DataFrame, size: float | str) -> DataFrame:
    """Add ``lat`` and ``lon``, the centre of the row's cell."""
    return df.withColumns(
        {"lat": cell_centre("latitude", size), "lon": cell_centre("longitude", size)}
    )


def with_node_id(cells: DataFrame, size: float) -> DataFrame:
    """Prepend a ``node_id`` column containing the cell label."""
    return cells.select(cell_label(*CELL_COLUMNS, size).alias("node_id"), "*")


def aggregate_cluster_totals(
    points: DataFrame, size: float | str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate valid points by cell and cluster. The totals are additive across loads."""
    cells = with_cell(filter_valid_points(points), size)
    return cells.groupBy(*by, *CELL_COLUMNS, "cluster_label").agg(
        F.expr("count(*) AS points"),
        F.expr(f"sum({CONCENTRATION}) AS concentration_sum"),
        F.expr("count_if(hotspot = 1) AS hotspots"),
    )


def cells_from_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each cell's point count, mean concentration, hotspot ratio and most frequent cluster label.

    Ties are broken by the smallest label.
    """
    return totals.groupBy(*by, *CELL_COLUMNS).agg(
        F.expr("sum(points) AS point_count"),
        F.expr("sum(concentration_sum) / sum(points) AS avg_concentration"),
        F.expr("sum(hotspots) / sum(points) AS hotspot_ratio"),
        F.expr(
            "min_by(cluster_label, struct(cluster_label IS NULL, -points, cluster_label)) AS cluster_label"
        ),
    )


def grid_cells(
    points: DataFrame, size: float | str = ZONE_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate scored points into cells. Both steps use map-side aggregation, so dense cells do not cause skew."""
    return cells_from_totals(aggregate_cluster_totals(points, size, by), by)


def cell_concentrations(
    points: DataFrame, size: float = ZONE_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each cell's point count and mean concentration, for points without cluster or hotspot labels."""
    cells = with_cell(filter_valid_points(points), size)
    return cells.groupBy(*by, *CELL_COLUMNS).agg(
        F.count("*").alias("point_count"),
        F.avg(CONCENTRATION).alias("avg_concentration"),
    )


def build_cell_pyramid(
    points: DataFrame, sizes: Sequence[float] = PYRAMID_SIZES
) -> DataFrame:
    """Aggregate points at several grid resolutions in one scan, identified by ``cell_size``."""
    exploded = points.withColumn(
        "cell_size", F.explode(F.lit([float(size) for size in sizes]))
    )
    return grid_cells(exploded, "cell_size", ["cell_size"])
