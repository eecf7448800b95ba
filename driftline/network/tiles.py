"""Spatial partitioning into square grid tiles for iterative graph metrics.

Edges are short, so most stay within a tile. A task can run many local iterations between shuffles, and its memory
use is bounded by the tile size rather than the data volume.

Small networks are grouped into *bundles* that share tiles, because a group of a few rows has about the same overhead
as one of thousands. Networks share no edges, so they remain independent within a bundle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftline.functions.grid import block_index

TILE_CELLS = 128
TILE_KEY = ("bundle", "tile_row", "tile_col")

# Small tiles span at most this many degrees, so that even the coarsest grid is split into many tiles.
_SMALL_TILE_DEGREES = 80


def small_tile_cells(cell_size: float) -> int:
    """Return the side length of a small tile, in cells."""
    return max(min(int(_SMALL_TILE_DEGREES / cell_size), TILE_CELLS), 2)


def tile_columns(lat: str, lon: str, side: float) -> dict[str, Column]:
    """Build ``tile_row`` and ``tile_col`` for tiles of the given side length. Tile (0, 0) is centred on the origin."""
    return {
        "tile_row": block_index(lat, side, side / 2),
        "tile_col": block_index(lon, side, side / 2),
    }


def apply_per_tile(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    num_partitions: int,
    *,
    having: str | None = None,
) -> DataFrame:
    """Apply ``func`` to each tile. If ``having`` is set, keep only tiles where that column is true for some row."""
    partitioned = df.repartition(num_partitions, *TILE_KEY)
    if having:
        partitioned = partitioned.withColumn(
            "wanted", F.bool_or(having).over(Window.partitionBy(*TILE_KEY))
        ).filter("wanted")
    return partitioned.groupBy(*TILE_KEY).applyInArrow(func, schema)


def to_numpy_arrays(table: pa.Table, *col_names: str) -> Sequence[np.ndarray]:
    """Convert the given columns of an Arrow table to NumPy arrays."""
    return [table[name].to_numpy() for name in col_names]


def flatten_list_columns(table: pa.Table, *col_names: str) -> Sequence[np.ndarray]:
    """Flatten list columns of matching lengths, returning the parent row indices followed by each column's elements."""
    lists = [table[name].combine_chunks() for name in col_names]
    return [
        pc.list_parent_indices(lists[0]).to_numpy(),
        *[column.flatten().to_numpy() for column in lists],
    ]


def locate_ids(
    sorted_ids: np.ndarray, query_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each query id in ``sorted_ids`` and a mask of the ids that were found."""
    indices = np.searchsorted(sorted_ids, query_ids).clip(max=len(sorted_ids) - 1)
    return indices, sorted_ids[indices] == query_ids
