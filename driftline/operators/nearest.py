"""Exact nearest-neighbour join on the sphere, with no distance limit, using only equi-joins.

The globe is partitioned into progressively finer cells. Each occupied cell keeps only the sites that could be
nearest to some location in it: a site is pruned if the whole cell lies beyond the bisector between it and
the site nearest to the cell's centre (the filtering test of Kanungo et al., 2002). Cells are split until there
are few candidates per point on average, and each point is then compared with its cell's candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    TIE_TOLERANCE_KM,
    great_circle_km,
    is_valid_position,
    squared_chord,
    unit_vector,
)
from driftline.operators.lookup import LookupTable
from driftline.runtime import checkpoint_dataframe, get_parallelism

SITES_PER_POINT = 16

# Cells are 22.5 degrees wide at level 0 and are split 8 x 8 at each further level, to a minimum of about 10 metres.
_BASE_GRID_ROWS = 8
_SPLIT_FACTOR = 8
_NUM_LEVELS = 7

# Number of levels whose cell counts are derived from a single scan of the points.
_LEVELS_PER_PASS = 3

_CELL_KEY = ["cell_row", "cell_col"]
_PARENT_KEY = ["parent_row", "parent_col"]
_SITE_COLUMNS = ["site", *[f"site_{axis}" for axis in AXES]]


def _cell_size_degrees(level: int) -> float:
    return 180 / (_BASE_GRID_ROWS * _SPLIT_FACTOR**level)


def _with_cell_index(points: DataFrame, level: int) -> DataFrame:
    cell_size = _cell_size_degrees(level)
    return points.withColumns(
        {
            "cell_row": F.expr(
                f"least(floor((latitude + 90) / {cell_size}D), {round(180 / cell_size) - 1})"
            ),
            "cell_col": F.expr(
                f"least(floor(pmod(longitude, 360D) / {cell_size}D), {round(360 / cell_size) - 1})"
            ),
        }
    )


def _aggregate_cells_at_level(
    level: int, counts: DataFrame, counts_level: int
) -> DataFrame:
    """Roll up counts from the same or a finer level into occupied cells with their ``points``, centre and parent."""
    cell_size = _cell_size_degrees(level)
    rollup_factor = _SPLIT_FACTOR ** (counts_level - level)
    split_factor = _SPLIT_FACTOR if level else 1
    grouped = counts.groupBy(
        *[F.expr(f"{name} div {rollup_factor} AS {name}") for name in _CELL_KEY]
    )
    return grouped.agg(F.sum("count").alias("points")).withColumns(
        {
            **{
                parent: F.expr(f"{name} div {split_factor}")
                for name, parent in zip(_CELL_KEY, _PARENT_KEY, strict=True)
            },
            **unit_vector(
                "centre_",
                f"(cell_row + 0.5D) * {cell_size}D - 90",
                f"(cell_col + 0.5D) * {cell_size}D",
            ),
        }
    )


def _prune_candidate_sites(
    parent_sites: DataFrame, cells: LookupTable, level: int
) -> DataFrame:
    """For each cell, keep the parent's sites that could be nearest, or tied for nearest, somewhere in the cell."""
    pairs = cells.join(parent_sites, _PARENT_KEY).withColumn(
        "gap", squared_chord("centre_", "site_")
    )
    best = pairs.groupBy(_CELL_KEY).agg(
        F.min("gap").alias("best_gap"),
        *[F.min_by(f"site_{axis}", "gap").alias(f"best_{axis}") for axis in AXES],
    )
    cell_radius = math.radians(_cell_size_degrees(level)) / math.sqrt(2)
    # Convert the 1 mm tie tolerance to half-squared-chord units at this distance, doubled as a safety margin.
    tolerance = 2 * TIE_TOLERANCE_KM / EARTH_RADIUS_KM * (F.sqrt("gap") + cell_radius)
    is_candidate = (
        F.expr("(gap - best_gap) / 2")
        <= cell_radius * F.sqrt(squared_chord("best_", "site_")) + tolerance
    )
    return (
        LookupTable(best, cells.max_rows)
        .join(pairs, _CELL_KEY)
        .filter(is_candidate)
        .select(*_CELL_KEY, *_SITE_COLUMNS, "points")
    )


def _build_candidate_lookup(
    points: DataFrame, sites: DataFrame
) -> tuple[LookupTable, int]:
    """Return a lookup table of candidate sites per occupied cell, and the grid level of those cells."""
    sites_by_row = sites.withColumn(
        "parent_row", F.expr(f"explode(sequence(0L, {_BASE_GRID_ROWS - 1}))")
    )
    parent_sites = sites_by_row.withColumn(
        "parent_col", F.expr(f"explode(sequence(0L, {2 * _BASE_GRID_ROWS - 1}))")
    )
    for level in range(_NUM_LEVELS):
        if level % _LEVELS_PER_PASS == 0:
            counts_level = min(level + _LEVELS_PER_PASS, _NUM_LEVELS) - 1
            counts = checkpoint_dataframe(
                _with_cell_index(points, counts_level).groupBy(_CELL_KEY).count()
            )
            cell_count, point_count = counts.agg(
                F.count("*"), F.expr("coalesce(sum(count), 0)")
            ).first()
        cells = LookupTable(
            _aggregate_cells_at_level(level, counts, counts_level), cell_count
        )
        candidates = checkpoint_dataframe(
            _prune_candidate_sites(parent_sites, cells, level)
        )
        candidate_count, comparisons = candidates.agg(
            F.count("*"), F.expr("coalesce(sum(points), 0)")
        ).first()
        if comparisons <= SITES_PER_POINT * point_count:
            break
        parent_sites = candidates.select(*_CELL_KEY, *_SITE_COLUMNS).toDF(
            *_PARENT_KEY, *_SITE_COLUMNS
        )
    return LookupTable(candidates.drop("points"), candidate_count), level


def find_nearest_site(
    points: DataFrame,
    key: Sequence[str],
    sites: DataFrame,
    site_id_col: str,
    distance_col: str,
) -> DataFrame:
    """Return each point's ``key``, its nearest site in ``site_id_col`` and the distance in km in ``distance_col``.

    Both inputs must have ``latitude`` and ``longitude``. Points must have valid coordinates; sites with invalid ones
    are ignored. Sites within 1 mm of the minimum distance are tied, and the smallest id is chosen. If there are no
    sites, both result columns are null.
    """
    positions = (
        sites.filter(is_valid_position())
        .groupBy("latitude", "longitude")
        .agg(F.min(site_id_col).alias("site"))
    )
    vectors = positions.withColumns(unit_vector("site_")).select(_SITE_COLUMNS)
    candidates, level = _build_candidate_lookup(
        points, vectors.repartition(get_parallelism(sites.sparkSession), "site")
    )
    indexed_points = _with_cell_index(points, level).withColumns(unit_vector())

    # Both aggregations reduce a point's candidates map-side, in the same task as the join.
    point_cols = [*key, *_CELL_KEY, *AXES]
    distance_km = great_circle_km("", "site_")
    min_distances = (
        candidates.join(indexed_points, _CELL_KEY, "left")
        .groupBy(point_cols)
        .agg(F.min(distance_km).alias("least_km"))
    )
    tied_site = F.when(
        distance_km <= F.col("least_km") + TIE_TOLERANCE_KM, F.col("site")
    )
    by_point = candidates.join(min_distances, _CELL_KEY, "left").groupBy(point_cols)
    nearest = by_point.agg(
        F.min(tied_site).alias(site_id_col),
        F.min_by(distance_km, tied_site).alias(distance_col),
    )
    return nearest.select(*key, site_id_col, distance_col)
