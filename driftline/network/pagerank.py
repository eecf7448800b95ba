"""Concentration-weighted PageRank.

A node distributes its rank to its neighbours in proportion to link weight. A node with no positive link weight is
*dangling* and distributes its rank uniformly. Links are undirected, so a dangling node receives only the uniform share
that every node gets. That share can therefore be derived from the dangling node count, with no global sum per iteration.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.grid import block_index
from driftline.network.graph import Network
from driftline.network.tiles import (
    TILE_CELLS,
    to_numpy_arrays,
    flatten_list_columns,
    locate_ids,
    apply_per_tile,
    small_tile_cells,
)
from driftline.runtime import checkpoint_dataframe, union_all

DAMPING = 0.85
TOLERANCE_PER_NODE = 1e-6
MAX_ITERATIONS = 100

_WARM_UP_ITERATIONS = 70
_ITERATIONS_PER_CHECKPOINT = 3
_TRANSITION_EXPRS = (
    "links.id AS targets",
    "transform(links.weight, w -> coalesce(try_divide(w, strength), 0)) AS shares",
)


def _replicate_to_tiles(nodes: DataFrame, margin: int) -> DataFrame:
    """Replicate each node to the four tiles of side ``2 * margin`` within ``margin`` cells; one copy is ``owned``."""
    indexed_nodes = nodes.withColumns(
        {
            "half_row": block_index("grid_row", margin),
            "half_col": block_index("grid_col", margin),
        }
    )
    return indexed_nodes.selectExpr(
        "*", "explode(sequence(0, 3)) AS corner"
    ).selectExpr(
        *nodes.columns,
        "shiftright(half_row, 1) + corner div 2 AS tile_row",
        "shiftright(half_col, 1) + corner % 2 AS tile_col",
        "corner = 2 * (half_row & 1) + (half_col & 1) AS owned",
    )


def _iterate_in_tiles(
    nodes: DataFrame, margin: int, iterations: int, network: Network
) -> DataFrame:
    """Run power iterations with a single shuffle, returning each node's initial and per-iteration ``ranks``.

    Input nodes provide ``rank`` and ``even_share``, which is updated to ``teleport + recycled * even_share`` in every
    iteration. Rank propagates one hop per iteration, so with a margin of k hops the first k iterations are exact.
    """

    def run_power_iterations(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids, initial_rank, is_owned = to_numpy_arrays(tile, "id", "rank", "owned")
        teleport, dangling_factor, uniform_share = to_numpy_arrays(
            tile, "teleport", "recycled", "even_share"
        )
        src_idx, target_ids, transition_probs = flatten_list_columns(
            tile, "targets", "shares"
        )
        dst_idx, in_tile = locate_ids(ids, target_ids)
        is_boundary = np.bincount(src_idx, ~in_tile, len(ids)) > 0
        damped_probs = DAMPING * transition_probs * in_tile
        history = [initial_rank]
        for _ in range(iterations):
            uniform_share = teleport + dangling_factor * uniform_share
            inflow = np.bincount(dst_idx, damped_probs * history[-1][src_idx], len(ids))
            history.append(np.where(is_boundary, initial_rank, uniform_share + inflow))
        ranks = pa.FixedSizeListArray.from_arrays(
            np.array(history).T[is_owned].ravel(), len(history)
        )
        owned_nodes = (
            tile.select(["network", "id"])
            .filter(is_owned)
            .append_column("ranks", ranks.cast(pa.list_(pa.float64())))
        )
        return owned_nodes.append_column(
            "even_share", pa.array(uniform_share[is_owned])
        )

    input_exprs = [
        "network",
        "id",
        "grid_row",
        "grid_col",
        "rank",
        "even_share",
        "teleport",
        "recycled",
        *_TRANSITION_EXPRS,
    ]
    schema = f"network {dict(nodes.dtypes)['network']}, id long, ranks array<double>, even_share double"
    bundled_nodes = nodes.selectExpr(*input_exprs).withColumn("bundle", network.bundle)
    return apply_per_tile(
        _replicate_to_tiles(bundled_nodes, margin),
        run_power_iterations,
        schema,
        network.partitions,
        having="owned",
    )


def stepwise_pagerank(network: Network) -> DataFrame:
    """Return ``id`` and ``pagerank`` as defined for the risk score: standard power iteration from uniform ranks.

    Each network stops at the first iteration whose mean absolute rank change is below ``TOLERANCE_PER_NODE``, or at
    ``MAX_ITERATIONS``. Tiles run as many iterations as they can compute exactly, and Spark then aggregates the
    changes to find each network's stopping iteration.
    """
    max_link_cells = max(math.floor(network.settings.reach), 1)
    margin = max(small_tile_cells(network.settings.cell_size) // 2, max_link_cells)
    iterations_per_pass = margin // max_link_cells
    nodes = network.with_totals(
        network.nodes,
        f"(1 - {DAMPING}D) / count(*) AS teleport",
        f"{DAMPING}D * avg(int(strength = 0)) AS recycled",
    )
    active_nodes = nodes.selectExpr(
        "*", "1 / network_size AS rank", "1 / network_size AS even_share"
    )

    results = []
    for completed_iterations in range(0, MAX_ITERATIONS, iterations_per_pass):
        iterations = min(iterations_per_pass, MAX_ITERATIONS - completed_iterations)
        history = checkpoint_dataframe(
            _iterate_in_tiles(active_nodes, margin, iterations, network)
        )
        stop_iterations = (
            history.selectExpr(
                "network", "ranks", f"explode(sequence(1, {iterations})) AS step"
            )
            .groupBy("network", "step")
            .agg(F.expr("avg(abs(ranks[step] - ranks[step - 1])) AS change"))
            .filter(
                f"change < {TOLERANCE_PER_NODE} OR step = {MAX_ITERATIONS - completed_iterations}"
            )
            .groupBy("network")
            .agg(F.min("step").alias("stop"))
        )
        rank_sql = f"ranks[coalesce(stop, {iterations})] AS rank"
        state = checkpoint_dataframe(
            network.attach(history, stop_iterations, "left").selectExpr(
                "id", rank_sql, "even_share", "stop"
            )
        )
        results.append(
            state.filter("stop IS NOT NULL").selectExpr("id", "rank AS pagerank")
        )
        unconverged = state.filter("stop IS NULL").drop("stop")
        if unconverged.isEmpty():
            break
        active_nodes = nodes.join(unconverged, "id")
    return union_all(results)


def converged_pagerank(
    network: Network, relative_error: float = 1e-3, *, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Return ``id`` and ``pagerank``, with each rank within ``relative_error`` of the exact solution.

    Ranks are proportional to the solution of ``x = 1 + DAMPING * inflow(x)``, and twice the largest residual of that
    equation bounds the relative error of every rank. Per-tile iterations provide a warm start. Each further iteration
    is one join and one aggregation, with Chebyshev acceleration, which applies because links are symmetric.
    """
    if relative_error < 1e-10:
        raise ValueError("The relative error must be at least 1e-10")
    uniform_ranks = network.nodes.selectExpr(
        "*",
        f"1 / (1 - {DAMPING}D) AS rank",
        "1D AS even_share",
        "1D AS teleport",
        "0D AS recycled",
    )
    warm_start = _iterate_in_tiles(
        uniform_ranks, max(tile_cells // 2, 1), _WARM_UP_ITERATIONS, network
    )
    state = warm_start.selectExpr(
        "id AS src",
        "element_at(ranks, -1) AS value",
        "element_at(ranks, -1) AS previous",
    )

    # A zero-weight self-loop carries each node's previous values forward without a second join.
    transitions_sql = (
        "arrays_zip(array_append(targets, id), array_append(shares, 0D)) AS routes"
    )
    transitions = (
        network.nodes.selectExpr("id", *_TRANSITION_EXPRS)
        .selectExpr("id AS src", transitions_sql)
        .hint("shuffle_hash")
    )
    message_aggs = [
        F.expr(f"1 + {DAMPING}D * sum(share * value) AS pushed"),
        F.expr("sum(if(src = dst, value, 0)) AS value"),
        F.expr("sum(if(src = dst, previous, 0)) AS previous"),
    ]
    omega = 1.0
    next_omega = 1 / (1 - DAMPING**2 / 2)
    residual = math.inf
    iterations = 1
    while 2 * residual > relative_error:
        for _ in range(iterations):
            messages = state.join(transitions, "src").selectExpr(
                "src", "value", "previous", "inline(routes) AS (dst, share)"
            )
            chebyshev_sql = f"previous + {omega}D * (pushed - previous) AS value"
            state = (
                messages.groupBy("dst")
                .agg(*message_aggs)
                .selectExpr("dst AS src", chebyshev_sql, "value AS previous", "pushed")
            )
            omega = next_omega
            next_omega = 1 / (1 - DAMPING**2 * next_omega / 4)
        state = checkpoint_dataframe(state)
        iterations = _ITERATIONS_PER_CHECKPOINT
        residual = state.agg(
            F.expr("coalesce(max(abs(pushed - previous)), 0)")
        ).first()[0]

    raw_ranks = network.nodes.select("network", "id").join(state, F.expr("id = src"))
    totals = raw_ranks.groupBy("network").agg(F.sum("pushed").alias("total"))
    return network.attach(raw_ranks, totals).selectExpr(
        "id", "pushed / total AS pagerank"
    )
