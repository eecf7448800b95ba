"""Shortest-path metrics: betweenness, hop distribution and average path length.

Searches run within *parts*, sets of nodes with no links to other parts. Exact metrics use every node as a source;
estimates use evenly spaced pivots in each connected component, and are exact for small components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.grid import block_index
from driftline.network import searches
from driftline.network.graph import Network
from driftline.network.groups import connected_components
from driftline.operators.lookup import LookupTable
from driftline.operators.ranking import with_rank
from driftline.runtime import checkpoint_dataframe, run_concurrently, union_all

PIVOTS = 256


def _compute_part_stats(members: DataFrame, pivots: int | None) -> DataFrame:
    """Return each part's node, arc and source counts, and its sampling weight (``stands_for``, nodes per source)."""
    sizes = members.groupBy("network", "part").agg(
        F.expr("count(*) AS node_count"), F.expr("sum(degree) AS arc_count")
    )
    part_stats = sizes.withColumn("source_count", F.least("node_count", F.lit(pivots)))
    return part_stats.selectExpr("*", "node_count / source_count AS stands_for")


def _with_sources(
    members: DataFrame, part_stats: DataFrame, pivots: int | None
) -> DataFrame:
    """Return the members of the given parts with their part's sampling statistics and an ``is_source`` flag."""
    nodes = LookupTable.measured(
        part_stats.select("part", "source_count", "stands_for")
    ).join(members, ["part"])
    if pivots is None:
        return nodes.withColumn("is_source", F.lit(True))
    # Systematic sampling along a Z-order curve covers a part better than random sampling.
    z_order = [
        block_index(axis, block_size)
        for block_size in (128, 64, 32, 16, 8, 4)
        for axis in ("grid_row", "grid_col")
    ]
    ranked = with_rank(
        nodes, ["part"], [*z_order, F.xxhash64("lat", "lon"), "id"], "place", "size"
    )
    return checkpoint_dataframe(
        ranked.withColumn(
            "is_source", F.expr(f"(place * {pivots} + size div 2) % size < {pivots}")
        )
    )


def betweenness(network: Network, pivots: int | None = None) -> DataFrame:
    """Return ``id`` and ``betweenness``, the fraction of shortest paths between other nodes that pass through a node.

    Link length increases with concentration. With ``pivots`` the value is estimated, and each path is weighted by the
    node's distance from the source (Geisberger et al., 2008) to avoid overestimating a pivot's neighbours.
    """
    if pivots is None:
        all_sources_exprs = (
            "network AS part",
            "network_size AS source_count",
            "true AS is_source",
        )
        nodes = network.nodes.selectExpr("*", *all_sources_exprs)
        weight = "1"
    else:
        members = connected_components(network).withColumnRenamed("component", "part")
        # With distance weighting, the two directions of a path together count once instead of twice.
        nodes = _with_sources(members, _compute_part_stats(members, pivots), pivots)
        weight = "2 * stands_for"
    dependencies = searches.compute_dependencies(
        nodes, network.settings.cell_size, by_distance=pivots is not None
    )
    betweenness_sql = (
        f"try_divide({weight} * dependency, (network_size - 1D) * (network_size - 2D))"
    )
    return nodes.join(dependencies, "id", "left").selectExpr(
        "id", f"least(coalesce({betweenness_sql}, 0), 1) AS betweenness"
    )


def _count_pairs_by_hops(
    members: DataFrame, part_stats: DataFrame, pivots: int | None, cell_size: float
) -> DataFrame:
    largest_per_network = part_stats.groupBy("network").agg(
        F.expr("min_by(struct(*), struct(-node_count, part)) AS largest")
    )
    largest_parts = largest_per_network.select("largest.*")
    hop_counts = searches.hop_counts(
        _with_sources(members, largest_parts, pivots), cell_size
    )
    by_hops = hop_counts.join(largest_parts, "part").groupBy("network", "hops")
    return by_hops.agg(
        F.expr("bigint(rint(sum(pairs * stands_for) / 2)) AS pair_count")
    )


def hop_distribution(network: Network, pivots: int | None = None) -> DataFrame:
    """Return the ``pair_count`` of unordered node pairs by ``hops`` in each network's largest component.

    Ties in component size are broken by smallest node id. With ``pivots`` the counts are estimates.
    """
    members = connected_components(network).withColumnRenamed("component", "part")
    return _count_pairs_by_hops(
        members,
        _compute_part_stats(members, pivots),
        pivots,
        network.settings.cell_size,
    )


def with_cumulative_share(distribution: DataFrame) -> DataFrame:
    """Add the cumulative share of each network's pairs by hop count; the window has only one row per hop count."""
    network_window = Window.partitionBy("network")
    share = F.sum("pair_count").over(network_window.orderBy("hops")) / F.sum(
        "pair_count"
    ).over(network_window)
    return distribution.withColumn("cumulative_share", share)


def connectivity(network: Network, pivots: int | None = None) -> DataFrame:
    """Return each network's size, component statistics and the average path length of its largest component."""
    members = connected_components(network).withColumnRenamed("component", "part")
    part_stats = _compute_part_stats(members, pivots)
    network_stats = part_stats.groupBy("network").agg(
        F.expr("sum(node_count) AS total_nodes"),
        F.expr("sum(arc_count) div 2 AS total_edges"),
        F.expr("count(*) AS component_count"),
        F.expr("sum(node_count * (node_count - 1) div 2) AS connected_pairs"),
        F.expr("max(node_count) AS largest_component_nodes"),
        F.expr(
            "min_by(arc_count, struct(-node_count, part)) div 2 AS largest_component_edges"
        ),
    )
    distribution = _count_pairs_by_hops(
        members, part_stats, pivots, network.settings.cell_size
    ).groupBy("network")
    path_lengths = distribution.agg(
        F.expr("sum(hops * double(pair_count)) / sum(pair_count) AS avg_path_length")
    )
    return network_stats.join(path_lengths, "network", "left").fillna(
        0.0, ["avg_path_length"]
    )


def removal_impact(network: Network, removed: DataFrame) -> DataFrame:
    """Return a single network's connectivity for each ``scenario``: 'before' and 'after' removing the given nodes."""
    metrics = run_concurrently(
        network.spark,
        lambda: connectivity(network),
        lambda: connectivity(network.without(removed)),
    )
    # A global aggregation yields a row of zeros for an empty network.
    totals = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in metrics[0].columns
        if name != "network"
    ]
    scenarios = zip(("before", "after"), metrics, strict=True)
    return union_all(
        [
            df.agg(F.lit(scenario).alias("scenario"), *totals)
            for scenario, df in scenarios
        ]
    )
