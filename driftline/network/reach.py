"""Multi-source shortest paths: the hop count from each node to its nearest origin."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from driftline.network.graph import Network
from driftline.network.tiles import (
    TILE_KEY,
    TILE_CELLS,
    to_numpy_arrays,
    flatten_list_columns,
    locate_ids,
    apply_per_tile,
    tile_columns,
)
from driftline.operators.lookup import LookupTable
from driftline.runtime import checkpoint_dataframe

_UNREACHED = 2**31 - 1


def _propagate_hops_in_tile(tile: pa.Table) -> pa.Table:
    """Propagate the minimum (hops, origin) within a tile. Rows with null ``targets`` are incoming messages."""
    tile = tile.sort_by("id")
    row_ids, hops, origin = to_numpy_arrays(tile, "id", "hops", "origin")
    is_node = tile["targets"].is_valid().to_numpy()
    origins, origin_idx = np.unique(origin, return_inverse=True)
    # Encode (hops, origin) as a single integer key that sorts by hops, then by origin.
    hop_stride = len(origins)
    row_keys = hops * hop_stride + origin_idx
    nodes = tile.filter(is_node)
    ids = row_ids[is_node]
    best_keys = row_keys[is_node]
    np.minimum.at(best_keys, locate_ids(ids, row_ids)[0], row_keys)

    src_idx, target_ids = flatten_list_columns(nodes, "targets")
    dst_idx, in_tile = locate_ids(ids, target_ids)
    while (
        can_relax := in_tile & (best_keys[src_idx] + hop_stride < best_keys[dst_idx])
    ).any():
        np.minimum.at(
            best_keys, dst_idx[can_relax], best_keys[src_idx[can_relax]] + hop_stride
        )
    updated_columns = {
        "hops": best_keys // hop_stride,
        "origin": origins[best_keys % hop_stride],
        "changed": best_keys < row_keys[is_node],
    }
    return pa.table(
        {name: updated_columns.get(name, nodes[name]) for name in nodes.column_names}
    )


def with_hops_from_origins(
    network: Network, is_origin: Column, *, tile_cells: int = 2 * TILE_CELLS
) -> DataFrame:
    """Return the nodes with ``hops``, ``origin_lat`` and ``origin_lon``, all null if no origin is reachable.

    Ties are broken by smallest origin id. Each pass runs every tile to convergence and then sends updates to other
    tiles, so the number of shuffles depends on the tile boundaries that a path crosses, not on its hop count.
    """
    tile_size = tile_cells * network.settings.cell_size
    tiled_nodes = network.nodes.withColumn("bundle", network.bundle).withColumns(
        tile_columns("lat", "lon", tile_size)
    )
    state = tiled_nodes.selectExpr(
        *TILE_KEY,
        "id",
        "links.id AS targets",
        "links.lat AS target_lats",
        "links.lon AS target_lons",
        f"{_UNREACHED}L AS hops",
        "id AS origin",
        "false AS changed",
    )
    messages = tiled_nodes.filter(is_origin).selectExpr(
        *TILE_KEY, "id", "0L AS hops", "id AS origin"
    )
    while not messages.isEmpty():
        tile_input = state.unionByName(messages, allowMissingColumns=True)
        state = checkpoint_dataframe(
            apply_per_tile(
                tile_input,
                _propagate_hops_in_tile,
                tile_input.schema,
                network.partitions,
            )
        )
        updates = state.filter("changed").selectExpr(
            "bundle",
            "struct(tile_row, tile_col) AS home",
            "hops + 1 AS hops",
            "origin",
            "inline(arrays_zip(targets, target_lats, target_lons)) AS (id, lat, lon)",
        )
        tiled_updates = updates.withColumns(tile_columns("lat", "lon", tile_size))
        messages = tiled_updates.filter("struct(tile_row, tile_col) != home").select(
            messages.columns
        )
    origins = network.nodes.filter(is_origin).selectExpr(
        "id AS origin", "lat AS origin_lat", "lon AS origin_lon"
    )
    reachable_nodes = LookupTable.measured(origins).join(
        state.filter(f"hops < {_UNREACHED}"), ["origin"]
    )
    return network.nodes.join(
        reachable_nodes.selectExpr(
            "id", "int(hops) AS hops", "origin_lat", "origin_lon"
        ),
        "id",
        "left",
    )
