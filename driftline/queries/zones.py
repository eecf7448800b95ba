"""Queries on the network of 5-degree zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.network import cells, paths, risk
from driftline.network.graph import Network, build_network
from driftline.network.groups import detect_communities
from driftline.network.pagerank import converged_pagerank
from driftline.network.results import analyse, with_communities
from driftline.network.routes import plan_routes
from driftline.operators.ranking import with_rank
from driftline.reports import insights, network_views
from driftline.runtime import checkpoint_dataframe, run_concurrently
from driftline.sources.tables import load_table


def _load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.grid_cells(load_table(spark, data_dir, "scored_points"))


def _load_network(spark: SparkSession, data_dir: str) -> Network:
    return build_network(_load_zones(spark, data_dir))


def _compute_published_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.published(risk.spread_risk(_load_network(spark, data_dir)))


def _compute_risk_with_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    network = _load_network(spark, data_dir)
    ranked_nodes, communities = run_concurrently(
        spark,
        lambda: checkpoint_dataframe(risk.spread_risk(network)),
        lambda: detect_communities(network),
    )
    return with_communities(ranked_nodes, communities)


def zone_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scored points into zones, which form the nodes of the network."""
    return cells.with_node_id(_load_zones(spark, data_dir), cells.ZONE_SIZE)


def zone_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between nearby zones, weighted by concentration."""
    return (
        _load_network(spark, data_dir)
        .links()
        .select("source", "target", "weight", "distance")
    )


def zone_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's exact weighted betweenness centrality to identify transport corridors."""
    network = _load_network(spark, data_dir)
    nodes = cells.with_node_id(network.nodes, cells.ZONE_SIZE)
    return nodes.join(paths.betweenness(network), "id").select("node_id", "betweenness")


def zone_spread_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's spread risk score, score components, rank and tier."""
    ranked_nodes = risk.spread_risk(_load_network(spark, data_dir))
    return ranked_nodes.select(
        "node_id", *risk.SCORE_WEIGHTS, "spread_risk_score", "risk_rank", "risk_tier"
    )


def bridge_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones with both high betweenness and high concentration, ranked by risk."""
    network = _load_network(spark, data_dir)
    bridge_nodes = risk.bridges(
        network, checkpoint_dataframe(risk.spread_risk(network))
    )
    return with_rank(
        bridge_nodes, ["network"], ["risk_rank"], "bridge_rank", "bridge_count"
    ).select(
        "node_id",
        "bridge_rank",
        "betweenness",
        "avg_concentration",
        "betweenness_cutoff",
        "concentration_cutoff",
    )


def risk_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edge with the coordinates and risk tier of both endpoints."""
    network = _load_network(spark, data_dir)
    return risk.risk_links(
        network, checkpoint_dataframe(risk.spread_risk(network))
    ).drop("network")


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve summary metrics of the zone network."""
    return analyse(_load_network(spark, data_dir)).summary.drop("network")


def zone_hop_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of hop counts between zone pairs in the largest connected component."""
    return paths.with_cumulative_share(
        paths.hop_distribution(_load_network(spark, data_dir))
    ).drop("network")


def bridge_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how removing the bridge zones affects network connectivity and path lengths."""
    network = _load_network(spark, data_dir)
    bridge_ids = risk.bridges(
        network, checkpoint_dataframe(risk.spread_risk(network))
    ).select("id")
    return paths.removal_impact(network, bridge_ids).drop("largest_component_edges")


def monthly_zone_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one network per month and return each zone's PageRank with the previous month's value."""
    dated_readings = load_table(spark, data_dir, "sensor_readings").filter(
        "obs_date IS NOT NULL"
    )
    monthly_readings = dated_readings.withColumn(
        "network", F.trunc("obs_date", "month")
    )
    network = build_network(cells.cell_concentrations(monthly_readings, by=["network"]))
    pagerank_df = cells.with_node_id(network.nodes, cells.ZONE_SIZE).join(
        converged_pagerank(network), "id"
    )
    node_window = Window.partitionBy("node_id").orderBy("network")
    is_consecutive_month = F.lag("network").over(node_window) == F.add_months(
        "network", -1
    )
    return pagerank_df.select(
        F.col("network").alias("month_start"),
        "node_id",
        "avg_concentration",
        "pagerank",
        F.when(is_consecutive_month, F.lag("pagerank").over(node_window)).alias(
            "previous_pagerank"
        ),
    )


def cleanup_route_planning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops on a learned cleanup route starting from each Critical zone."""
    network = _load_network(spark, data_dir)
    return plan_routes(network, checkpoint_dataframe(risk.spread_risk(network))).drop(
        "network"
    )


def top_influence_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 zones by PageRank."""
    return network_views.top_influence(_compute_published_risk(spark, data_dir))


def top_bridge_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 zones by betweenness centrality."""
    return network_views.top_corridors(_compute_published_risk(spark, data_dir))


def risk_map_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones with marker styles for the risk map."""
    return network_views.map_nodes(_compute_published_risk(spark, data_dir))


def risk_map_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges whose endpoints are both Critical or High zones."""
    return network_views.map_edges(risk_edge_list(spark, data_dir))


def tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of zones in each risk tier."""
    return network_views.tier_counts(_compute_published_risk(spark, data_dir))


def alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 Critical and High zones by risk, formatted for operators."""
    return network_views.top_alerts(
        risk.published(_compute_risk_with_communities(spark, data_dir))
    )


def zone_community_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the network's communities as candidate management zones."""
    return insights.community_profiles(_compute_risk_with_communities(spark, data_dir))


def underrated_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones rated Critical or High because of their network position rather than their concentration."""
    return insights.underrated_zones(
        checkpoint_dataframe(risk.spread_risk(_load_network(spark, data_dir)))
    )
