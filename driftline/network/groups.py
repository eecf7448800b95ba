"""Connected components and communities of a network."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.network.cells import HOTSPOT_RATIO_THRESHOLD
from driftline.network.graph import Network, NetworkSettings, build_network
from driftline.network.louvain import community_labels
from driftline.network.tiles import (
    TILE_KEY,
    flatten_list_columns,
    locate_ids,
    apply_per_tile,
    small_tile_cells,
    tile_columns,
)
from driftline.operators import components
from driftline.operators.components import relabel
from driftline.operators.lookup import LookupTable
from driftline.runtime import checkpoint_dataframe


def _merge_tile(tile: pa.Table) -> pa.Table:
    """Label the connected components within a tile using minimum-root hooking and pointer jumping."""
    tile = tile.sort_by("id")
    ids, (src_idx, target_ids) = tile["id"].to_numpy(), flatten_list_columns(
        tile, "targets"
    )
    dst_idx, in_tile = locate_ids(ids, target_ids)
    src_idx = src_idx[in_tile]
    dst_idx = dst_idx[in_tile]
    root = np.arange(len(ids))
    while (root[src_idx] != root[dst_idx]).any():
        np.minimum.at(root, root[src_idx], root[dst_idx])
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"old": ids, "new": ids[root]})


def _label_by_first_node(
    network: Network, labels: DataFrame, label_column: str
) -> DataFrame:
    """Label each node with the smallest id in its group; ``labels`` maps node ids (``old``) to groups (``new``)."""
    min_ids = LookupTable(
        labels.groupBy("new").agg(F.min("old").alias(label_column)), network.node_count
    )
    node_labels = min_ids.join(labels, ["new"]).selectExpr("old AS id", label_column)
    return checkpoint_dataframe(
        LookupTable(node_labels, network.node_count).join_even(network.nodes, ["id"])
    )


def connected_components(
    network: Network, *, tile_cells: int | None = None
) -> DataFrame:
    """Return the nodes with ``component``, the smallest node id in their connected component.

    Components are first computed within each tile, leaving only the few cross-tile links to be contracted by joins.
    """
    cell_size = network.settings.cell_size
    tiled_nodes = network.nodes.withColumns(
        tile_columns(
            "lat", "lon", (tile_cells or small_tile_cells(cell_size)) * cell_size
        )
    )
    adjacency = tiled_nodes.withColumn("bundle", network.bundle).selectExpr(
        *TILE_KEY, "id", "links.id AS targets"
    )
    tile_components = apply_per_tile(
        adjacency, _merge_tile, "old long, new long", network.partitions
    )
    tile_labels = LookupTable(checkpoint_dataframe(tile_components), network.node_count)

    links = network.arcs().filter("src < dst").select("src", "dst")
    cross_tile_labels = components.connected_components(
        relabel(relabel(links, "src", tile_labels), "dst", tile_labels)
    )
    labels = relabel(
        tile_labels.table,
        "new",
        LookupTable(cross_tile_labels.toDF("old", "new"), network.node_count),
    )
    return _label_by_first_node(network, labels, "component")


def detect_communities(network: Network) -> DataFrame:
    """Return the nodes with ``community``, the smallest node id in their Louvain community.

    A network with zero total weight is split into its connected components.
    """
    return _label_by_first_node(
        network, checkpoint_dataframe(community_labels(network).table), "community"
    )


def with_group_summary(members: DataFrame, label_column: str) -> DataFrame:
    """Add each group's ``<label_column>_size`` and its first node's ``<label_column>_lat`` and ``<label_column>_lon``."""
    group_stats = members.groupBy(label_column).agg(
        F.min_by("lat", "id").alias(f"{label_column}_lat"),
        F.min_by("lon", "id").alias(f"{label_column}_lon"),
        F.count("*").alias(f"{label_column}_size"),
    )
    return LookupTable.measured(group_stats).join(members, [label_column])


def largest_components(network: Network) -> Network:
    """Restrict each network to its largest component, breaking ties by smallest node id."""
    members = connected_components(network)
    component_sizes = members.groupBy("network", "component").count().groupBy("network")
    largest = component_sizes.agg(
        F.expr("min_by(component, struct(-count, component)) AS largest"),
        F.expr("max(count) AS network_size"),
    )
    component_nodes = network.attach(members.drop("network_size"), largest).filter(
        "component = largest"
    )
    return replace(
        network,
        nodes=checkpoint_dataframe(component_nodes.drop("component", "largest")),
    )


def hotspot_patches(cells: DataFrame, cell_size: float) -> DataFrame:
    """Summarise contiguous patches of cells that meet the hotspot ratio threshold, using 8-connectivity."""
    adjacency_settings = NetworkSettings(
        cell_size=cell_size, radius=1.5 * cell_size, neighbours=8
    )
    members = connected_components(
        build_network(
            cells.filter(F.col("hotspot_ratio") >= HOTSPOT_RATIO_THRESHOLD),
            adjacency_settings,
        )
    )
    patches = members.groupBy("component").agg(
        F.expr("min_by(lat, id) AS patch_lat"),
        F.expr("min_by(lon, id) AS patch_lon"),
        F.expr("count(*) AS cell_count"),
        F.expr("sum(point_count) AS point_count"),
        F.expr(
            "sum(avg_concentration * point_count) / sum(point_count) AS avg_concentration"
        ),
        F.expr("max(lat) AS max_lat"),
        F.expr("min(lon) AS min_lon"),
        F.expr("max(lon) AS max_lon"),
    )
    return patches.drop("component")
