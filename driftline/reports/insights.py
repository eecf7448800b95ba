"""Network insights not captured by concentration or ocean condition clusters alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.network.risk import URGENT_TIERS, concentration_tiers


def community_profiles(nodes: DataFrame) -> DataFrame:
    """Aggregate ranked nodes by community: bounding box, mean concentration, risk and distinct cluster count."""
    return nodes.groupBy("community").agg(
        F.expr("min_by(node_id, risk_rank) AS riskiest_node"),
        F.expr("count(*) AS zone_count"),
        F.expr("count_if(risk_tier = 'Critical') AS critical_zones"),
        F.expr("count(DISTINCT cluster_label) AS cluster_count"),
        F.expr("sum(point_count) AS point_count"),
        F.expr(
            "sum(avg_concentration * point_count) / sum(point_count) AS avg_concentration"
        ),
        *[
            F.expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
            for axis in ("lat", "lon")
            for agg_func in ("min", "max")
        ],
    )


def underrated_zones(nodes: DataFrame) -> DataFrame:
    """Return the Critical and High zones that would fall below High if ranked by concentration alone."""
    is_underrated = F.col("risk_tier").isin(*URGENT_TIERS) & ~F.col("tier").isin(
        *URGENT_TIERS
    )
    underrated_nodes = concentration_tiers(nodes).filter(is_underrated)
    return underrated_nodes.selectExpr(
        "node_id",
        "avg_concentration",
        "pagerank",
        "betweenness",
        "risk_rank",
        "risk_tier",
        "cell_rank AS concentration_rank",
        "tier AS concentration_tier",
    )
