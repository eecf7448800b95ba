"""Cleanup route planning by value iteration, with the risk network as the state space.

A vessel's state is the link that it last traversed. The reward for entering a zone is its risk score minus a cost
per degree travelled. Each Bellman update is one join and one aggregation over the links. Routes are then built from
all Critical zones in parallel by greedily following the learned values, with no route visiting a zone twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.network.graph import Network
from driftline.runtime import checkpoint_dataframe


@dataclass(frozen=True)
class RouteSettings:
    """Route planning settings: ``legs`` is the maximum leg count and ``discount`` the per-leg discount factor."""

    legs: int = 6
    discount: float = 0.9
    cost_per_degree: float = 0.005


def link_values(
    network: Network, risk: DataFrame, settings: RouteSettings = RouteSettings()
) -> DataFrame:
    """Return each arc with ``values``, where element k is the optimal return for taking it with k legs remaining.

    Routes may end early but cannot make U-turns. Degrees are bounded, which also bounds the join between arcs
    and their successors.
    """
    scored_arcs = network.arcs().join(
        risk.selectExpr("id AS dst", "spread_risk_score"), "dst"
    )
    reward_sql = f"spread_risk_score - {settings.cost_per_degree}D * distance AS reward"
    arcs = checkpoint_dataframe(
        scored_arcs.selectExpr(
            "src", "dst", "distance", "spread_risk_score", reward_sql
        )
    )
    arc_values = arcs.withColumn("values", F.array("reward"))
    for _ in range(settings.legs - 1):
        # The top two outgoing arcs per zone are enough to find the best one that is not a U-turn.
        top_successors = arc_values.groupBy(F.col("src").alias("dst")).agg(
            F.expr(
                "slice(sort_array(collect_list(struct(element_at(values, -1) AS value, dst)), false), 1, 2) AS best"
            )
        )
        future_value_sql = "greatest(get(best, if(best[0].dst = src, 1, 0)).value, 0)"
        updated_values = F.expr(
            f"array_append(values, reward + {settings.discount}D * {future_value_sql})"
        )
        arc_values = checkpoint_dataframe(
            arc_values.join(top_successors, "dst")
            .withColumn("values", updated_values)
            .drop("best")
        )
    return arc_values


def plan_routes(
    network: Network, risk: DataFrame, settings: RouteSettings = RouteSettings()
) -> DataFrame:
    """Return one row per stop on the route from each Critical zone, with cumulative distance and risk cleared."""
    arc_values = link_values(network, risk, settings).withColumnRenamed("src", "at")
    routes = risk.filter("risk_tier = 'Critical'").selectExpr(
        "node_id AS start_node",
        "id AS start",
        "id AS at",
        "array(named_struct('id', id, 'distance_sailed', 0D, 'risk_cleared', spread_risk_score)) AS stops",
    )
    next_stop_sql = """named_struct('id', dst,
                                'distance_sailed', element_at(stops, -1).distance_sailed + distance,
                                'risk_cleared', element_at(stops, -1).risk_cleared + spread_risk_score)"""
    for remaining_legs in reversed(range(settings.legs)):
        is_eligible_sql = (
            f"values[{remaining_legs}] > 0 AND NOT array_contains(stops.id, dst)"
        )
        candidates = routes.join(arc_values, "at", "left").groupBy(
            "start_node", "start", "at"
        )
        next_stops = candidates.agg(
            F.expr("any_value(stops) AS stops"),
            F.expr(
                f"min_by({next_stop_sql}, if({is_eligible_sql}, struct(-values[{remaining_legs}], dst), NULL)) AS next"
            ),
        )
        routes = next_stops.selectExpr(
            "start_node",
            "start",
            "next.id AS at",
            "if(next IS NULL, stops, array_append(stops, next)) AS stops",
        )
    exploded_stops = routes.selectExpr(
        "start_node", "posexplode(stops) AS (stop_no, stop)"
    )
    stops = exploded_stops.select("start_node", "stop_no", "stop.*")
    zones = risk.select(
        "id", "network", "node_id", "lat", "lon", "risk_tier", "spread_risk_score"
    )
    return stops.join(zones, "id").select(
        "network",
        "start_node",
        "stop_no",
        *zones.columns[2:],
        "distance_sailed",
        "risk_cleared",
    )
