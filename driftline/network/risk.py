"""Spread-risk scoring, risk tiers and pollution bridge detection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.numbers import round_columns
from driftline.network.cells import CELL_COLUMNS, with_node_id
from driftline.network.graph import LINK_ENDPOINT_COLUMNS, Network
from driftline.network.local_measures import degree_centrality
from driftline.network.pagerank import converged_pagerank, stepwise_pagerank
from driftline.network.paths import betweenness
from driftline.operators.ranking import with_rank
from driftline.runtime import checkpoint_dataframe, run_concurrently

# Score weights: 40% concentration (per 100 µg/L), 30% PageRank (scaled by 10), 20% betweenness, 10% degree centrality.
SCORE_WEIGHTS = {
    "avg_concentration": 0.004,
    "pagerank": 3.0,
    "betweenness": 0.2,
    "degree_centrality": 0.1,
}

# Tiers in descending order of severity, and the relative-rank thresholds between them.
TIERS = ("Critical", "High", "Moderate", "Low")
TIER_CUTS = (0.15, 0.35, 0.60)
URGENT_TIERS = ("Critical", "High")

# Decimal places for each metric in the published output.
PUBLISHED_DECIMALS = {
    "avg_concentration": 3,
    "hotspot_ratio": 3,
    "pagerank": 6,
    "betweenness": 6,
    "degree_centrality": 4,
    "clustering_coeff": 4,
    "spread_risk_score": 6,
    "weight": 3,
    "distance": 2,
    "avg_path_length": 2,
    "graph_density": 4,
}


@dataclass(frozen=True)
class RiskSettings:
    """Settings for risk scoring. ``weights`` correspond to the metrics in ``SCORE_WEIGHTS``, in that order.

    Two settings are intended for fine grids. ``pivots`` estimates path metrics from that many sources per component.
    ``converge_pagerank`` runs PageRank to convergence, as the default stopping criterion is too loose for small ranks.
    """

    weights: tuple[float, ...] = tuple(SCORE_WEIGHTS.values())
    tier_cuts: tuple[float, ...] = TIER_CUTS
    pivots: int | None = None
    converge_pagerank: bool = False

    def __post_init__(self) -> None:
        if len(self.weights) != len(SCORE_WEIGHTS):
            raise ValueError(
                f"There must be one weight for each of {', '.join(SCORE_WEIGHTS)}"
            )
        if len(self.tier_cuts) != len(TIER_CUTS) or sorted([0, *self.tier_cuts, 1]) != [
            0,
            *self.tier_cuts,
            1,
        ]:
            raise ValueError("There must be three tier cuts that rise from 0 to 1")
        if self.pivots is not None and self.pivots < 1:
            raise ValueError("The number of pivots must be positive")


def published(df: DataFrame) -> DataFrame:
    """Round the metric columns of a node, link or summary table for output."""
    return round_columns(df, PUBLISHED_DECIMALS)


def risk_order() -> list[Column]:
    """Return sort expressions for descending risk score, breaking ties by ``lat``, then ``lon``."""
    return [F.desc("spread_risk_score"), F.asc("lat"), F.asc("lon")]


def with_tiers(
    cells: DataFrame,
    order_by: list[Column],
    rank_column: str,
    tier_column: str,
    thresholds: Sequence[float] = TIER_CUTS,
) -> DataFrame:
    """Rank each network's cells by ``order_by``, and add ``relative_rank`` (0 to 1) and the corresponding tier."""
    ranked = with_rank(cells, ["network"], order_by, rank_column, "size")
    with_relative_rank = ranked.withColumn(
        "relative_rank", F.expr(f"({rank_column} - 1) / greatest(size - 1, 1)")
    ).drop("size")
    when_clauses = " ".join(
        f"WHEN relative_rank < {threshold}D THEN '{tier}'"
        for tier, threshold in zip(TIERS, thresholds)
    )
    return with_relative_rank.withColumn(
        tier_column, F.expr(f"CASE {when_clauses} ELSE '{TIERS[-1]}' END")
    )


def concentration_tiers(cells: DataFrame) -> DataFrame:
    """Add ``cell_rank`` and ``tier`` based only on mean concentration, rounded to six decimal places."""
    order_by = [F.round("avg_concentration", 6).desc(), *map(F.asc, CELL_COLUMNS)]
    return with_tiers(
        cells.withColumn("network", F.lit(0)), order_by, "cell_rank", "tier"
    ).drop("network")


def spread_risk(network: Network, settings: RiskSettings = RiskSettings()) -> DataFrame:
    """Return the nodes with ``node_id``, unrounded metrics, ``spread_risk_score``, ``risk_rank`` and ``risk_tier``."""
    compute_pagerank = (
        converged_pagerank if settings.converge_pagerank else stepwise_pagerank
    )
    pagerank_scores, betweenness_scores = run_concurrently(
        network.spark,
        lambda: compute_pagerank(network),
        lambda: checkpoint_dataframe(betweenness(network, settings.pivots)),
    )
    nodes = network.nodes.drop("links").withColumn(
        "degree_centrality", degree_centrality()
    )
    score_sql = " + ".join(
        f"{weight}D * {name}"
        for name, weight in zip(SCORE_WEIGHTS, settings.weights, strict=True)
    )
    node_metrics = nodes.join(pagerank_scores, "id").join(betweenness_scores, "id")
    scored = node_metrics.withColumn(
        "spread_risk_score",
        F.round(F.expr(score_sql), PUBLISHED_DECIMALS["spread_risk_score"]),
    )
    tiered = with_tiers(
        scored, risk_order(), "risk_rank", "risk_tier", settings.tier_cuts
    )
    return with_node_id(tiered, network.settings.cell_size)


def bridges(network: Network, risk: DataFrame) -> DataFrame:
    """Return nodes above both the 80th percentile of betweenness and the median concentration, rounded for output.

    Percentiles are computed over rounded grid-cell metrics, so the number of distinct values is bounded.
    """
    nodes = published(risk)
    cutoffs = nodes.groupBy("network").agg(
        F.percentile("betweenness", 0.8).alias("betweenness_cutoff"),
        F.median("avg_concentration").alias("concentration_cutoff"),
    )
    nodes_with_cutoffs = network.attach(nodes, cutoffs)
    return nodes_with_cutoffs.filter(
        "betweenness > betweenness_cutoff AND avg_concentration > concentration_cutoff"
    )


def risk_links(network: Network, risk: DataFrame) -> DataFrame:
    """Return the links, rounded for output, with the label, coordinates and risk tier of both endpoints."""
    links = network.links()
    for join_key, endpoint in (("src", "source"), ("dst", "target")):
        links = links.join(
            risk.selectExpr(f"id AS {join_key}", f"risk_tier AS {endpoint}_risk"),
            join_key,
        )
    columns = [
        "network",
        "source",
        "target",
        "weight",
        "distance",
        *LINK_ENDPOINT_COLUMNS,
        "source_risk",
        "target_risk",
    ]
    return published(links.select(columns))
