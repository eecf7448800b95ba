"""Tests for the zone network and its published tables against a brute-force reference on the sample data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import accumulate, pairwise
from threading import Lock

import pytest

from driftline.queries import zones
from tests.brute_force import (
    ReferenceGraph,
    cell_means,
    round_half_up,
    format_cell_name,
    tier_for_rank,
)
from tests.support import assert_same_rows, index_by_key

URGENT_LEVELS = ("Critical", "High")


def memoize_step(step):
    """Wrap the step in a thread-safe cache so it runs only once per set of arguments."""
    lock, cached_step = Lock(), cache(step)

    def wrapper(*args):
        with lock:
            return cached_step(*args)

    return wrapper


@pytest.fixture(scope="module")
def graph(sql):
    return ReferenceGraph(cell_means(sql("FROM scored_points")))


@pytest.fixture(scope="module")
def nodes(graph, sql):
    """Return the expected rows of the published node table, keyed by node ID and excluding communities."""
    cells = index_by_key(sql("FROM $zone_aggregates"), "node_id")
    clustering = graph.clustering()
    return {
        row["node_id"]: cells[row["node_id"]]
        | row
        | {
            "hotspot_ratio": round_half_up(cells[row["node_id"]]["hotspot_ratio"], 3),
            "clustering_coeff": round_half_up(clustering[row["lat"], row["lon"]], 4),
        }
        for row in graph.published
    }


@pytest.fixture(scope="module")
def edges(graph, nodes):
    def make_endpoint(role, cell):
        tier = nodes[format_cell_name(cell)]["risk_tier"]
        return {
            role: format_cell_name(cell),
            f"{role}_lat": cell[0],
            f"{role}_lon": cell[1],
            f"{role}_risk": tier,
        }

    return [
        {
            "weight": round_half_up(graph.weights[src][dst], 3),
            "distance": round_half_up(math.dist(src, dst), 2),
        }
        | make_endpoint("source", src)
        | make_endpoint("target", dst)
        for src, dst in graph.links
    ]


@pytest.mark.parametrize("query", [zones.zone_betweenness, zones.zone_spread_risk])
def test_metrics_scores_and_tiers_match_reference(run, graph, query):
    assert_same_rows(run(query), graph.risk, 1e-12)


def test_bridge_zones(run, graph):
    assert_same_rows(run(zones.bridge_zones), graph.bridges)


def test_published_edges(run, edges):
    assert_same_rows(run(zones.risk_edge_list), edges)


def test_map_edges_connect_only_urgent_zones(run, edges):
    expected = [
        edge
        for edge in edges
        if edge["source_risk"] in URGENT_LEVELS and edge["target_risk"] in URGENT_LEVELS
    ]
    assert_same_rows(run(zones.risk_map_edges), expected)


@pytest.mark.parametrize(
    ("query", "measure"),
    [(zones.top_influence_zones, "pagerank"), (zones.top_bridge_zones, "betweenness")],
)
def test_top_zones_by_centrality(run, graph, nodes, query, measure):
    assert_same_rows(
        run(query), [nodes[row["node_id"]] | row for row in graph.top(measure, 20)]
    )


def test_map_nodes_are_styled_by_tier(run, nodes):
    styles = {
        "Critical": ("#ef4444", 16),
        "High": ("#f97316", 11),
        "Moderate": ("#eab308", 7),
        "Low": ("#22c55e", 4),
    }
    expected = [
        row | dict(zip(("color", "marker_size"), styles[row["risk_tier"]]))
        for row in nodes.values()
    ]
    assert_same_rows(run(zones.risk_map_nodes), expected)


def test_tier_breakdown(run, graph):
    counts = Counter(row["risk_tier"] for row in graph.risk)
    total = len(graph.nodes)
    expected = [
        {
            "risk_tier": tier,
            "tier_order": i,
            "zone_count": count,
            "total_zones": total,
            "zone_share": count / total,
        }
        for i, (tier, count) in enumerate(counts.items(), start=1)
    ]
    assert_same_rows(run(zones.tier_breakdown), expected)


def test_underrated_zones(run, graph):
    by_concentration = sorted(
        graph.risk,
        key=lambda row: (
            -round_half_up(row["avg_concentration"], 6),
            row["lat"],
            row["lon"],
        ),
    )
    ranked = [
        row
        | {
            "concentration_rank": rank,
            "concentration_tier": tier_for_rank(rank, len(by_concentration)),
        }
        for rank, row in enumerate(by_concentration, start=1)
    ]
    expected = [
        row
        for row in ranked
        if row["risk_tier"] in URGENT_LEVELS
        and row["concentration_tier"] not in URGENT_LEVELS
    ]
    assert_same_rows(run(zones.underrated_zones), expected)


def test_hop_distribution(run, graph):
    counts = graph.hop_counts
    expected = [
        {
            "hops": hops,
            "pair_count": counts[hops],
            "cumulative_share": cumulative_count / counts.total(),
        }
        for hops, cumulative_count in zip(
            counts, accumulate(counts.values()), strict=True
        )
    ]
    assert_same_rows(run(zones.zone_hop_distribution), expected)


def test_bridge_removal(run, graph):
    pruned_graph = ReferenceGraph(
        graph.concentration, without={(row["lat"], row["lon"]) for row in graph.bridges}
    )
    expected = [
        {
            "scenario": scenario,
            "total_nodes": len(scenario_graph.nodes),
            "total_edges": len(scenario_graph.links),
            "component_count": len(scenario_graph.components),
            "connected_pairs": sum(
                math.comb(len(component), 2) for component in scenario_graph.components
            ),
            "largest_component_nodes": len(scenario_graph.components[0]),
            "avg_path_length": scenario_graph.path_length,
        }
        for scenario, scenario_graph in (("before", graph), ("after", pruned_graph))
    ]
    assert_same_rows(run(zones.bridge_removal_impact), expected)


def test_monthly_influence_uses_separate_graph_per_month(run, sql):
    readings_by_month = defaultdict(list)
    for row in sql("FROM sensor_readings WHERE obs_date IS NOT NULL"):
        readings_by_month[row["obs_date"].replace(day=1)].append(row)
    graphs = {
        month: ReferenceGraph(cell_means(rows))
        for month, rows in readings_by_month.items()
    }
    actual = index_by_key(run(zones.monthly_zone_influence), "month_start", "node_id")
    assert len(actual) == sum(
        len(monthly_graph.nodes) for monthly_graph in graphs.values()
    )
    for month, monthly_graph in graphs.items():
        for cell, pagerank in monthly_graph.converged_pagerank.items():
            row = actual[month, format_cell_name(cell)]
            previous_month_row = actual.get(
                ((month - timedelta(1)).replace(day=1), format_cell_name(cell)), {}
            )
            assert math.isclose(row["pagerank"], pagerank, rel_tol=1e-3)
            assert math.isclose(
                row["avg_concentration"], monthly_graph.concentration[cell]
            )
            assert row["previous_pagerank"] == previous_month_row.get("pagerank")


def test_routes_follow_edges_and_outperform_greedy_baseline(run, graph):
    risk_scores = {
        (row["lat"], row["lon"]): row["spread_risk_score"] for row in graph.risk
    }
    routes = defaultdict(list)
    for stop in sorted(
        run(zones.cleanup_route_planning), key=lambda stop: stop["stop_no"]
    ):
        route = routes[stop["start_node"]]
        route.append((stop["lat"], stop["lon"]))
        assert stop["risk_cleared"] == pytest.approx(
            sum(risk_scores[cell] for cell in route)
        )
        assert stop["distance_sailed"] == pytest.approx(
            sum(math.dist(*leg) for leg in pairwise(route))
        )
    assert set(routes) == {
        row["node_id"] for row in graph.risk if row["risk_tier"] == "Critical"
    }

    def compute_reward(src, dst):
        return risk_scores[dst] - 0.005 * math.dist(src, dst)

    def compute_discounted_return(route):
        return sum(
            0.9**i * compute_reward(*leg) for i, leg in enumerate(pairwise(route))
        )

    def extend_greedily(route):
        candidates = [
            (compute_reward(route[-1], cell), cell)
            for cell in graph.weights[route[-1]]
            if cell not in route
        ]
        return (
            extend_greedily([*route, max(candidates)[1]])
            if candidates and max(candidates)[0] > 0 and len(route) < 7
            else route
        )

    for start_node, route in routes.items():
        assert (
            format_cell_name(route[0]) == start_node
            and len(set(route)) == len(route) <= 7
        )
        assert all(dst in graph.weights[src] for src, dst in pairwise(route))
    assert sum(map(compute_discounted_return, routes.values())) > sum(
        compute_discounted_return(extend_greedily(route[:1]))
        for route in routes.values()
    )
