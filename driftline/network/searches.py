"""Multi-source shortest-path searches, partitioned by grid tile and source batch.

The state has one row per node and batch, with a vector holding one value per source. Each pass replicates a row to its
owning tile and to every tile whose halo contains it, then updates each tile's own nodes. A task holds at most one tile
of one batch at a time, and the number of shuffles scales with the tiles a path crosses rather than its hop count.

Small components (``part``) are hashed into bundles, in which vectors of equal width are processed together. Components
share no edges, so the same vector index can represent a different source in each of them.

Distances, path counts and Brandes' (2001) credits use the same iteration with different update rules.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.network.tiles import flatten_list_columns, locate_ids, small_tile_cells
from driftline.operators.lookup import LookupTable
from driftline.runtime import checkpoint_dataframe, estimate_num_partitions, union_all

_PASSES_PER_CHECKPOINT = 4
_MAX_BATCH_SIZE = 512

# Vectors are padded to a multiple of this, so that components of similar size have the same width.
_WIDTH_STEP = 16

# Target number of values in one vector column, per full tile and per task.
_VALUES_PER_TILE = 400_000
_VALUES_PER_TASK = 4_000_000

_CORNERS = ((1, 1), (-1, -1), (1, -1), (-1, 1))
_SEARCH_KEY = ["part", "batch"]

# Vectors are serialised with the narrowest of these dtypes that is lossless. Keyed by item size in bytes.
_VECTOR_TYPES = {1: np.uint8, 4: np.float32, 8: np.float64}


def _pack_matrix(matrix: np.ndarray) -> list[bytes]:
    with np.errstate(invalid="ignore", over="ignore"):
        downcasts = (matrix.astype(dtype) for dtype in _VECTOR_TYPES.values())
        return [
            vector.tobytes()
            for vector in next(
                (cast for cast in downcasts if (cast == matrix).all()), matrix
            )
        ]


def _unpack_matrix(packed: list[bytes], width: int) -> np.ndarray:
    chunks = (
        np.frombuffer(b"".join(group), _VECTOR_TYPES[size // width])
        for size, group in groupby(packed, len)
    )
    return np.concatenate(list(chunks), dtype=float).reshape(-1, width)


class _Tile(NamedTuple):
    """The subgraph for one tile and batch. Row ``n`` of ``heads`` and ``lengths`` is node ``n``'s adjacency list,
    padded with infinite-length edges. ``inner`` masks the nodes whose neighbours are all present. Updates arrive only
    through the remaining boundary nodes, and ``sources`` masks the searches with such updates.
    """

    rows: pa.Table
    heads: np.ndarray
    lengths: np.ndarray
    inner: np.ndarray
    sources: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, is_first_pass: bool) -> _Tile:
        tails, targets, lengths = flatten_list_columns(rows, "targets", "lengths")
        heads, present = locate_ids(rows["id"].to_numpy(), targets)
        slots = np.arange(len(tails)) - np.searchsorted(tails, tails)
        shape = (len(rows), slots.max() + 1)
        inner = np.bincount(tails, ~present) == 0
        sources = np.full(rows["width"][0].as_py(), is_first_pass)
        if masks := rows["news"].filter(~inner).drop_null().to_pylist():
            changed_bits = np.bitwise_or.reduce(
                np.frombuffer(b"".join(masks), np.uint8).reshape(len(masks), -1)
            )
            sources = np.unpackbits(changed_bits, count=len(sources)).view(bool)
        tile = cls(
            rows, np.zeros(shape, np.int64), np.full(shape, np.inf), inner, sources
        )
        tile.heads[tails, slots], tile.lengths[tails, slots] = heads, np.where(
            present, lengths, np.inf
        )
        return tile

    def values(self, col_name: str) -> np.ndarray | None:
        """Unpack a vector column to a matrix of nodes by active sources, or None if unset. Each entry is a *state*."""
        vectors = self.rows[col_name].to_pylist()
        return vectors[0] and _unpack_matrix(vectors, len(self.sources)).compress(
            self.sources, axis=1
        )

    def shortest_arcs(self) -> np.ndarray:
        """Return the flat state indices of the tail and head of each arc on a shortest path."""
        distance, endpoints = self.values("distance"), []
        for heads, lengths in zip(self.heads.T, self.lengths.T):
            tails = np.flatnonzero(lengths < np.inf)
            tail_dist = distance[tails]
            head_dist = distance[heads[tails]]
            is_shortest = (tail_dist + lengths[tails, None] == head_dist) & (
                tail_dist < head_dist
            )
            arcs, sources = np.divmod(np.flatnonzero(is_shortest), head_dist.shape[1])
            endpoints.append(
                np.stack([tails[arcs], heads[tails[arcs]]]) * head_dist.shape[1]
                + sources
            )
        return np.hstack(endpoints)

    def carried(
        self,
        previous: np.ndarray,
        increments: np.ndarray,
        src: np.ndarray,
        dst: np.ndarray,
    ) -> np.ndarray:
        """Recompute each inner state, in topological order, by summing its predecessors' values and ``increments``."""
        values = np.where(self.inner[:, None], 0.0, previous)
        is_pending = self.inner[dst // values.shape[1]]
        in_degree = np.bincount(dst[is_pending], minlength=values.size)
        while is_pending.any():
            src, dst = src[is_pending], dst[is_pending]
            is_pending = in_degree[src] > 0
            ready = np.flatnonzero(~is_pending)
            np.add.at(
                values.ravel(),
                dst[ready],
                values.take(src[ready]) + increments.take(src[ready]),
            )
            np.subtract.at(in_degree, dst[ready], 1)
        return values


# An update rule returns its column's values before and after converging within a tile.
_StateUpdate = tuple[np.ndarray, np.ndarray]
_UpdateRule = Callable[[_Tile], _StateUpdate]


def _relax_distances(tile: _Tile) -> _StateUpdate:
    """Run Bellman-Ford relaxation, starting from the states that a neighbour can improve."""
    if (previous := tile.values("distance")) is None:
        previous = np.where(
            tile.rows["slot"].to_numpy()[:, None] == np.arange(len(tile.sources)),
            0,
            np.inf,
        )
    distance = previous.copy()
    width = previous.shape[1]
    for heads, lengths in zip(tile.heads.T, tile.lengths.T):
        np.minimum(distance, previous[heads] + lengths[:, None], out=distance)
    frontier = np.flatnonzero(distance < previous)
    while len(frontier):
        nodes, sources = np.divmod(frontier, width)
        states = tile.heads[nodes] * width + sources[:, None]
        candidate_dist = tile.lengths[nodes] + distance.take(frontier)[:, None]
        shorter = np.flatnonzero(candidate_dist < distance.take(states))
        np.minimum.at(
            distance.ravel(), states.take(shorter), candidate_dist.take(shorter)
        )
        improved = np.sort(states.take(shorter))
        frontier = improved[np.diff(improved, prepend=-1) > 0]
    return previous, distance


def _count_shortest_paths(tile: _Tile) -> _StateUpdate:
    """Count shortest paths. Ties are rare, so the initial estimate of one path per node is usually correct."""
    distance = tile.values("distance")
    if (previous := tile.values("paths")) is None:
        previous = (distance > 0) & (distance < np.inf)
    return previous, tile.carried(previous, distance == 0, *tile.shortest_arcs())


def _weight_paths(
    paths: np.ndarray, distance: np.ndarray, by_distance: bool
) -> np.ndarray:
    return paths * np.where(paths > 0, distance, 0) if by_distance else paths


def _backpropagate_credits(tile: _Tile, by_distance: bool) -> _StateUpdate:
    """Propagate credit backwards along shortest paths. A state's dependency is its credit times its path count."""
    paths = _weight_paths(tile.values("paths"), tile.values("distance"), by_distance)
    if (previous := tile.values("credit")) is None:
        previous = np.zeros(paths.shape)
    return previous, tile.carried(
        previous, 1 / np.where(paths > 0, paths, np.inf), *tile.shortest_arcs()[::-1]
    )


def _update_tile(rows: pa.Table, col_name: str, rule: _UpdateRule) -> pa.Table:
    """Return the rows owned by the tile, with ``col_name`` recomputed for searches with pending updates.

    The ``news`` column is a bitmask of the values that changed in each row, or null if none did.
    """
    rows, is_first_pass = rows.sort_by("id"), rows[col_name].null_count > 0
    owned = rows.filter(rows["owned"]).drop(["tile", "owned", "task"])
    updated = {"news": pa.nulls(len(owned), pa.binary())}
    if len(owned) and (tile := _Tile.of(rows, is_first_pass)).sources.any():
        before, after = (values[rows["owned"].to_numpy()] for values in rule(tile))
        values = (
            after
            if is_first_pass
            else _unpack_matrix(owned[col_name].to_pylist(), len(tile.sources))
        )
        changed = np.zeros(values.shape, bool)
        values[:, tile.sources], changed[:, tile.sources] = after, after != before
        masks = pa.array(
            [bits.tobytes() for bits in np.packbits(changed, axis=1)],
            pa.binary(),
            ~changed.any(axis=1),
        )
        updated = {col_name: _pack_matrix(values), "news": masks}
    return pa.table(
        {column: updated.get(column, owned[column]) for column in owned.column_names}
    )


def _iterate_until_converged(
    state: DataFrame,
    col_name: str,
    rule: _UpdateRule,
    num_partitions: int,
    passes: int = _PASSES_PER_CHECKPOINT,
) -> DataFrame:
    """Add a vector column, iterating until no updates cross a tile boundary. Converged searches skip later passes."""
    state = state.withColumns(
        dict.fromkeys([col_name, "news"], F.lit(None).cast("binary"))
    )
    converged = []
    # All batches of a tile cost the same, so round-robin assignment balances the load across tasks.
    schema = state.schema
    task = f"int(pmod(hash(bundle, tile) + batch, {num_partitions})) AS task"
    while True:
        for _ in range(passes):
            exploded = state.selectExpr("*", "explode(tiles) AS tile").selectExpr(
                "*", "tile = tiles[0] AS owned", task
            )
            tiles = exploded.repartitionById(num_partitions, "task").groupBy(
                "task", "bundle", "width", "batch", "tile"
            )
            state = tiles.applyInArrow(
                lambda tile: _update_tile(tile, col_name, rule), schema
            )
        snapshot = checkpoint_dataframe(state)
        passes = _PASSES_PER_CHECKPOINT
        status = snapshot.groupBy(_SEARCH_KEY).agg(
            F.expr("bool_or(news IS NOT NULL AND size(tiles) > 1) AS has_news")
        )
        search_count, active_count = status.selectExpr(
            "count(*)", "count_if(has_news)"
        ).first()
        if not active_count:
            return union_all([*converged, snapshot])
        state = snapshot
        if active_count < search_count:
            active_searches = LookupTable(
                checkpoint_dataframe(status.filter("has_news")), active_count
            )
            converged.append(active_searches.join(snapshot, _SEARCH_KEY, "left_anti"))
            state = active_searches.join(snapshot, _SEARCH_KEY, "left_semi")


def _initialise_searches(
    nodes: DataFrame, cell_size: float, lengths_expr: str
) -> tuple[DataFrame, int]:
    """Return the initial search state and a partition count suited to its size."""
    tile_cells = small_tile_cells(cell_size)
    side = tile_cells * cell_size
    width = min(_VALUES_PER_TILE // tile_cells**2, _MAX_BATCH_SIZE)

    def get_tile_id(point: Column) -> Column:
        return F.xxhash64(
            F.rint(point["lat"] / side) + 0.0, F.rint(point["lon"] / side) + 0.0
        )

    linked = nodes.filter("degree > 0")
    batch = F.expr(f"pmod(xxhash64(lat, lon), ceil(source_count / {width})) AS batch")
    batches = (
        linked.filter("is_source")
        .groupBy("part", batch)
        .agg(F.expr("sort_array(collect_list(id)) AS sources"))
    )
    # The owning tile comes first. The halo avoids an extra pass per crossing for paths along a tile boundary.
    corners = (
        f"struct(lat + {north * side / 4}D AS lat, lon + {east * side / 4}D AS lon)"
        for north, east in _CORNERS
    )
    points = F.expr(
        f"concat(array(struct(lat, lon), {', '.join(corners)}), arrays_zip(links.lat, links.lon))"
    )
    tiled = linked.withColumn(
        "tiles", F.array_distinct(F.transform(points, get_tile_id))
    )
    value_count = linked.selectExpr(
        f"coalesce(sum(greatest(source_count, {_WIDTH_STEP})), 0)"
    ).first()[0]
    state = (
        LookupTable.measured(batches)
        .join(tiled, ["part"])
        .selectExpr(
            *_SEARCH_KEY,
            f"pmod(xxhash64(part), {value_count // _VALUES_PER_TILE + 1}) AS bundle",
            "id",
            "tiles",
            "links.id AS targets",
            f"{lengths_expr} AS lengths",
            "array_position(sources, id) - 1 AS slot",
            f"int(ceil(size(sources) / {_WIDTH_STEP}) * {_WIDTH_STEP}) AS width",
        )
    )
    return state, estimate_num_partitions(
        nodes.sparkSession, value_count, _VALUES_PER_TASK
    )


def _unpack_vectors(column: pa.Array, widths: pa.Array) -> Iterator[np.ndarray]:
    for packed, width in zip(column.to_pylist(), widths.to_pylist(), strict=True):
        yield np.frombuffer(packed, _VECTOR_TYPES[len(packed) // width]).astype(float)


def compute_dependencies(
    nodes: DataFrame, cell_size: float, by_distance: bool
) -> DataFrame:
    """Compute each non-isolated ``id``'s ``dependency``: its summed fraction of the shortest paths from the sources.

    ``nodes`` must include ``part``, that component's ``source_count``, and ``is_source``. With ``by_distance``, each
    path is weighted by how far along it the node lies.
    """
    initial_state, num_partitions = _initialise_searches(
        nodes, cell_size, "links.length"
    )
    distances_df = _iterate_until_converged(
        initial_state, "distance", _relax_distances, num_partitions
    )
    paths_df = _iterate_until_converged(
        distances_df, "paths", _count_shortest_paths, num_partitions, passes=1
    )
    credits_df = _iterate_until_converged(
        paths_df,
        "credit",
        partial(_backpropagate_credits, by_distance=by_distance),
        num_partitions,
    )

    @F.arrow_udf("double")
    def sum_dependencies(
        credits: pa.Array, paths: pa.Array, distances: pa.Array, widths: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(_unpack_vectors(column, widths) for column in (credits, paths, distances))
        )
        return pa.array(
            [
                credit @ _weight_paths(count, distance, by_distance)
                for credit, count, distance in rows
            ]
        )

    return credits_df.groupBy("id").agg(
        F.sum(sum_dependencies("credit", "paths", "distance", "width")).alias(
            "dependency"
        )
    )


def hop_counts(nodes: DataFrame, cell_size: float) -> DataFrame:
    """Count the source-to-node ``pairs`` at each positive distance in ``hops``, per ``part``."""

    @F.arrow_udf("array<long>")
    def build_histograms(distances: pa.Array, widths: pa.Array) -> pa.Array:
        histograms = [
            np.bincount(hops[hops < np.inf].astype(int))
            for hops in _unpack_vectors(distances, widths)
        ]
        return pa.array(histograms, pa.list_(pa.int64()))

    initial_state, num_partitions = _initialise_searches(
        nodes, cell_size, "array_repeat(1D, size(links))"
    )
    distances_df = _iterate_until_converged(
        initial_state, "distance", _relax_distances, num_partitions
    )
    histograms = distances_df.select(
        "part", build_histograms("distance", "width").alias("tally")
    )
    by_hops = histograms.selectExpr(
        "part", "posexplode_outer(tally) AS (hops, pairs)"
    ).filter("hops > 0 AND pairs > 0")
    return by_hops.groupBy("part", "hops").agg(F.sum("pairs").alias("pairs"))
