"""Map layers, rankings and KPIs for the network dashboard. Inputs must cover one network, rounded as published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.parsing import lookup_value
from driftline.network.graph import LINK_ENDPOINT_COLUMNS
from driftline.network.risk import TIERS, URGENT_TIERS, risk_order

# Marker styles for each tier on the risk map.
TIER_COLORS = {
    "Critical": "#ef4444",
    "High": "#f97316",
    "Moderate": "#eab308",
    "Low": "#22c55e",
}
TIER_MARKER_SIZES = {"Critical": 16, "High": 11, "Moderate": 7, "Low": 4}

CARDS = (
    "critical_zones",
    "high_risk_zones",
    "graph_communities",
    "bridge_count",
    "avg_path_length",
    "graph_density",
)
TOP_LIST_LENGTH = 20
ALERT_LIST_LENGTH = 30


def _top_n(nodes: DataFrame, order_by: list[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with ``list_rank``. Limiting per task first keeps the unpartitioned window small."""
    return (
        nodes.orderBy(order_by)
        .limit(limit)
        .withColumn("list_rank", F.row_number().over(Window.orderBy(order_by)))
    )


def top_influence(nodes: DataFrame, limit: int = TOP_LIST_LENGTH) -> DataFrame:
    """Return the top zones by PageRank."""
    top_nodes = _top_n(nodes, [F.desc("pagerank"), *risk_order()], limit)
    return top_nodes.select(
        "list_rank",
        "node_id",
        "pagerank",
        "avg_concentration",
        "hotspot_ratio",
        "risk_tier",
    )


def top_corridors(nodes: DataFrame, limit: int = TOP_LIST_LENGTH) -> DataFrame:
    """Return the top zones by betweenness centrality."""
    top_nodes = _top_n(nodes, [F.desc("betweenness"), *risk_order()], limit)
    return top_nodes.select(
        "list_rank",
        "node_id",
        "betweenness",
        "avg_concentration",
        "spread_risk_score",
        "risk_tier",
    )


def top_alerts(nodes: DataFrame, limit: int = ALERT_LIST_LENGTH) -> DataFrame:
    """Return the top Critical and High zones by risk, formatted for operators."""
    return _top_n(
        nodes.filter(F.col("risk_tier").isin(*URGENT_TIERS)), risk_order(), limit
    ).selectExpr(
        "list_rank",
        "node_id AS grid_cell",
        "lat AS latitude",
        "lon AS longitude",
        "risk_tier",
        "avg_concentration AS avg_conc",
        "string(cast(hotspot_ratio * 100 AS decimal(4, 1))) || '%' AS hotspot_percent",
        "pagerank",
        "round(betweenness, 4) AS betweenness",
        "round(spread_risk_score, 4) AS spread_risk_score",
        "community",
    )


def map_nodes(nodes: DataFrame) -> DataFrame:
    """Style each zone by risk tier for the risk map and the concentration vs. PageRank chart."""
    return nodes.select(
        "node_id",
        "lat",
        "lon",
        "risk_tier",
        lookup_value("risk_tier", TIER_COLORS).alias("color"),
        lookup_value("risk_tier", TIER_MARKER_SIZES).alias("marker_size"),
        "avg_concentration",
        "pagerank",
        "spread_risk_score",
    )


def map_edges(edges: DataFrame) -> DataFrame:
    """Keep only edges whose endpoints are both Critical or High zones, to avoid cluttering the map."""
    is_urgent = F.col("source_risk").isin(*URGENT_TIERS) & F.col("target_risk").isin(
        *URGENT_TIERS
    )
    return edges.filter(is_urgent).select("source", "target", *LINK_ENDPOINT_COLUMNS)


def tier_counts(nodes: DataFrame) -> DataFrame:
    """Return the count and share of zones in each non-empty risk tier."""
    counts = nodes.groupBy("risk_tier").agg(F.count("*").alias("zone_count"))
    tier_order = {tier: rank for rank, tier in enumerate(TIERS, start=1)}
    return counts.select(
        "risk_tier",
        lookup_value("risk_tier", tier_order).alias("tier_order"),
        "zone_count",
        F.expr("sum(zone_count) OVER () AS total_zones"),
        F.expr("zone_count / sum(zone_count) OVER () AS zone_share"),
    )


def headline_figures(summary: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return dashboard KPIs with details of the highest-risk and highest-betweenness zones."""
    top_risk_lookup = nodes.selectExpr(
        "node_id AS top_risk_node",
        "lat AS top_risk_lat",
        "lon AS top_risk_lon",
        "spread_risk_score AS top_risk_score",
        "avg_concentration AS top_risk_concentration",
        "pagerank AS top_risk_pagerank",
    )
    top_bridge_lookup = nodes.selectExpr(
        "node_id AS top_bridge_node", "betweenness AS top_bridge_betweenness"
    )
    enriched_summary = summary.join(top_risk_lookup, "top_risk_node").join(
        top_bridge_lookup, "top_bridge_node"
    )
    return enriched_summary.select(
        *CARDS, *top_risk_lookup.columns, *top_bridge_lookup.columns
    )
