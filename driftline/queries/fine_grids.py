"""Queries on the higher-resolution 1-degree and 0.25-degree grids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.network import cells, groups, local_measures, paths, risk
from driftline.network.cells import CELL_COLUMNS, CELL_SIZE, FINE_SIZE
from driftline.network.graph import (
    LINK_ENDPOINT_COLUMNS,
    Network,
    NetworkSettings,
    build_network,
    proximity_pairs,
)
from driftline.network.pagerank import converged_pagerank
from driftline.network.reach import with_hops_from_origins
from driftline.runtime import checkpoint_dataframe, run_concurrently, union_all
from driftline.sources.tables import load_table


def _load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "scored_points")


def _load_network(
    spark: SparkSession,
    data_dir: str,
    size: float = FINE_SIZE,
    *,
    with_marks: bool = False,
) -> Network:
    aggregate_cells = cells.grid_cells if with_marks else cells.cell_concentrations
    return build_network(
        aggregate_cells(_load_points(spark, data_dir), size),
        NetworkSettings(cell_size=size),
    )


def grid_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scored points at resolutions of 5, 1 and 0.25 degrees."""
    return cells.build_cell_pyramid(_load_points(spark, data_dir))


def cell_proximity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of 1-degree cells within the link radius of each other."""
    cells_df = cells.cell_concentrations(
        _load_points(spark, data_dir), CELL_SIZE
    ).select(*CELL_COLUMNS)
    return proximity_pairs(cells_df, NetworkSettings(cell_size=CELL_SIZE))


def fine_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest-neighbour edges between 0.25-degree cells."""
    return (
        _load_network(spark, data_dir)
        .links()
        .select(*LINK_ENDPOINT_COLUMNS, "weight", "distance")
    )


def fine_degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree, strength (weighted degree) and degree centrality of each fine-grid cell."""
    nodes_df = _load_network(spark, data_dir).nodes.withColumn(
        "degree_centrality", local_measures.degree_centrality()
    )
    return nodes_df.select(*CELL_COLUMNS, "degree", "strength", "degree_centrality")


def fine_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concentration-weighted PageRank of each fine-grid cell."""
    network = _load_network(spark, data_dir)
    return network.nodes.join(converged_pagerank(network), "id").select(
        *CELL_COLUMNS, "pagerank"
    )


def fine_clustering_coeff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and weighted clustering coefficient of each fine-grid cell."""
    nodes_df = local_measures.clustering_coefficients(_load_network(spark, data_dir))
    return nodes_df.select(*CELL_COLUMNS, "triangle_count", "clustering_coeff")


def fine_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fine-grid cell to a connected component. Pollution cannot spread between components."""
    membership_df = groups.connected_components(_load_network(spark, data_dir))
    components_df = groups.with_group_summary(membership_df, "component")
    return components_df.select(
        *CELL_COLUMNS, "component_lat", "component_lon", "component_size"
    )


def largest_component_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the largest connected component of the fine-grid network."""
    largest_component = groups.largest_components(_load_network(spark, data_dir))
    edges_df = largest_component.with_totals(
        largest_component.links(), "count(*) AS component_size"
    )
    return edges_df.select(
        *LINK_ENDPOINT_COLUMNS, "weight", "distance", "component_size"
    )


def fine_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the fine-grid pollution network as candidate management zones."""
    network = _load_network(spark, data_dir)
    membership_df = groups.detect_communities(network)
    terms_df = local_measures.modularity_terms(network, membership_df, "community")
    modularity_df = terms_df.groupBy("network").agg(
        F.sum("modularity_term").alias("modularity")
    )
    communities_df = network.attach(
        groups.with_group_summary(membership_df, "community"), modularity_df
    )
    return communities_df.select(
        *CELL_COLUMNS, "community_lat", "community_lon", "community_size", "modularity"
    )


def cell_betweenness_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the betweenness centrality of the 1-degree cells from evenly spaced pivots."""
    network = _load_network(spark, data_dir, CELL_SIZE)
    return network.nodes.join(paths.betweenness(network, paths.PIVOTS), "id").select(
        *CELL_COLUMNS, "betweenness"
    )


def cell_path_length_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and estimated average path length of the 1-degree network's largest component."""
    return paths.connectivity(
        _load_network(spark, data_dir, CELL_SIZE), paths.PIVOTS
    ).selectExpr(
        "largest_component_nodes AS component_nodes",
        "largest_component_edges AS component_edges",
        "avg_path_length",
    )


def cell_spread_risk_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 1-degree cells by spread risk, using approximate betweenness and converged PageRank."""
    settings = risk.RiskSettings(pivots=paths.PIVOTS, converge_pagerank=True)
    ranked_df = risk.spread_risk(_load_network(spark, data_dir, CELL_SIZE), settings)
    metric_cols = ["avg_concentration", "degree_centrality", "pagerank", "betweenness"]
    return ranked_df.select(
        *CELL_COLUMNS, *metric_cols, "spread_risk_score", "risk_rank", "risk_tier"
    )


def fine_concentration_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all fine-grid cells by mean concentration and bucket them into tiers."""
    return risk.concentration_tiers(
        cells.cell_concentrations(_load_points(spark, data_dir), FINE_SIZE)
    )


def network_shape_by_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's size and density at each cell size, to help choose a resolution."""
    pyramid_df = checkpoint_dataframe(
        cells.build_cell_pyramid(_load_points(spark, data_dir))
    )

    def summarise_level(size: float) -> DataFrame:
        level_df = pyramid_df.filter(F.col("cell_size") == size).withColumnRenamed(
            "cell_size", "network"
        )
        return local_measures.network_shape(
            build_network(level_df, NetworkSettings(cell_size=size))
        )

    summary_dfs = run_concurrently(
        spark, *[partial(summarise_level, size) for size in cells.PYRAMID_SIZES]
    )
    return union_all(summary_dfs).withColumnRenamed("network", "cell_size")


def cluster_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fine-grid network's modularity terms, treating the condition clusters as communities."""
    network = _load_network(spark, data_dir, with_marks=True)
    return local_measures.modularity_terms(
        network, network.nodes, "cluster_label"
    ).drop("network")


def hotspot_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of fine-grid cells dominated by hotspots."""
    return groups.hotspot_patches(
        cells.grid_cells(_load_points(spark, data_dir), FINE_SIZE), FINE_SIZE
    )


def hops_from_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest hotspot cell by hop count for each fine-grid cell."""
    hops_df = with_hops_from_origins(
        _load_network(spark, data_dir, with_marks=True),
        F.col("hotspot_ratio") >= cells.HOTSPOT_RATIO_THRESHOLD,
    )
    return hops_df.select(*CELL_COLUMNS, "hops", "origin_lat", "origin_lon")
