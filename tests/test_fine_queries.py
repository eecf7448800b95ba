"""Test iterative graph metrics on the 1-degree and 0.25-degree networks against brute force on the sample data."""

import math
from collections import defaultdict

import pytest

from driftline.network.cells import grid_cells
from driftline.network.graph import NetworkSettings, build_network
from driftline.network.paths import betweenness
from driftline.queries import fine_grids
from driftline.queries.catalogue import discover_queries
from driftline.sources.tables import load_table
from tests.brute_force import ReferenceGraph, cell_means, risk_score, tier_for_rank
from tests.support import assert_same_rows, index_by_key, collect_records


@pytest.fixture(scope="module", autouse=True)
def start_queries(run):
    run.start(*discover_queries(fine_grids))


@pytest.fixture(scope="module")
def fine(sql):
    return ReferenceGraph(cell_means(sql("FROM scored_points"), 0.25))


@pytest.fixture(scope="module")
def medium(sql):
    return ReferenceGraph(cell_means(sql("FROM scored_points"), 1))


@pytest.fixture(scope="module")
def hot_cells(sql):
    return index_by_key(
        sql("FROM $fine_cells WHERE hotspot_ratio >= 0.5"), "lat", "lon"
    )


def assert_pagerank_converged(rows, graph):
    assert len(rows) == len(graph.nodes)
    assert sum(row["pagerank"] for row in rows) == pytest.approx(1)
    assert (
        max(
            abs(row["pagerank"] / graph.converged_pagerank[row["lat"], row["lon"]] - 1)
            for row in rows
        )
        < 1e-3
    )


def test_pagerank_converges(run, fine):
    assert_pagerank_converged(run(fine_grids.fine_pagerank), fine)


def test_connected_components_match_reference(run, fine):
    expected = [
        {
            "lat": lat,
            "lon": lon,
            "component_lat": root[0],
            "component_lon": root[1],
            "component_size": len(component),
        }
        for component, root in (
            (component, min(component)) for component in fine.components
        )
        for lat, lon in component
    ]
    assert_same_rows(run(fine_grids.fine_components), expected)


def test_largest_component_preserves_edges(run, sql, fine):
    largest = fine.components[0]
    edges = [
        edge
        for edge in sql("FROM $fine_edges")
        if (edge["source_lat"], edge["source_lon"]) in largest
    ]
    assert_same_rows(
        run(fine_grids.largest_component_edges),
        [edge | {"component_size": len(largest)} for edge in edges],
    )


def test_community_modularity_is_comparable_to_sequential_louvain(run, fine):
    rows = index_by_key(run(fine_grids.fine_communities), "lat", "lon")
    partition = {
        cell: (rows[cell]["community_lat"], rows[cell]["community_lon"])
        for cell in fine.nodes
    }
    members = defaultdict(set)
    for cell, community in partition.items():
        members[community].add(cell)
    assert all(community == min(cells) for community, cells in members.items())
    assert all(
        row["community_size"] == len(members[partition[cell]])
        for cell, row in rows.items()
    )
    assert all(
        any(cells <= component for component in fine.components)
        for cells in members.values()
    )
    (modularity,) = {row["modularity"] for row in rows.values()}
    assert modularity == pytest.approx(fine.modularity(partition), abs=1e-9)
    assert modularity > fine.louvain_modularity() - 0.02


def test_hops_from_hotspots(run, fine, hot_cells):
    reachable = fine.hops(*hot_cells)
    expected = [
        {
            "lat": cell[0],
            "lon": cell[1],
            "hops": hops,
            "origin_lat": lat,
            "origin_lon": lon,
        }
        for cell in fine.nodes
        for hops, (lat, lon) in [reachable.get(cell, (None, (None, None)))]
    ]
    assert_same_rows(run(fine_grids.hops_from_hotspots), expected)


def test_hotspot_patches_match_reference(run, hot_cells):
    expected = []
    for component in ReferenceGraph(
        dict.fromkeys(hot_cells, 1), radius=0.36, neighbours=8
    ).components:
        cells = [hot_cells[cell] for cell in component]
        point_count = sum(cell["point_count"] for cell in cells)
        expected.append(
            {
                "patch_lat": min(component)[0],
                "patch_lon": min(component)[1],
                "cell_count": len(component),
                "point_count": point_count,
                "avg_concentration": sum(
                    cell["avg_concentration"] * cell["point_count"] for cell in cells
                )
                / point_count,
                "max_lat": max(lat for lat, _ in component),
                "min_lon": min(lon for _, lon in component),
                "max_lon": max(lon for _, lon in component),
            }
        )
    assert_same_rows(run(fine_grids.hotspot_patches), expected)


def test_approx_betweenness_is_close_to_exact(spark, data_dir, run, medium):
    network = build_network(
        grid_cells(load_table(spark, data_dir, "scored_points"), 1),
        NetworkSettings(cell_size=1),
    )
    exact = index_by_key(
        collect_records(network.nodes.join(betweenness(network), "id")), "lat", "lon"
    )
    estimates = index_by_key(run(fine_grids.cell_betweenness_approx), "lat", "lon")
    errors = [
        abs(estimates[cell]["betweenness"] - exact[cell]["betweenness"])
        for cell in medium.nodes
    ]
    assert max(errors) < 0.025
    assert sum(errors) < 0.125 * sum(row["betweenness"] for row in exact.values())
    assert all(
        estimates[cell]["betweenness"] == 0
        for cell in medium.nodes
        if len(medium.weights[cell]) < 2
    )


def test_approx_path_length_is_close_to_exact(run, medium):
    (row,) = run(fine_grids.cell_path_length_approx)
    largest = medium.components[0]
    assert (row["component_nodes"], row["component_edges"]) == (
        len(largest),
        sum(src in largest for src, _ in medium.links),
    )
    assert row["avg_path_length"] == pytest.approx(medium.path_length, rel=0.01)


def test_approx_spread_risk_is_consistent_with_centrality_metrics(run, medium):
    rows = sorted(
        run(fine_grids.cell_spread_risk_approx),
        key=lambda r: (-r["spread_risk_score"], r["lat"], r["lon"]),
    )
    estimates = index_by_key(run(fine_grids.cell_betweenness_approx), "lat", "lon")
    assert_pagerank_converged(rows, medium)
    for rank, row in enumerate(rows, start=1):
        cell = row["lat"], row["lon"]
        assert math.isclose(row["betweenness"], estimates[cell]["betweenness"])
        assert row["degree_centrality"] == len(medium.weights[cell]) / (len(rows) - 1)
        assert row["spread_risk_score"] == risk_score(row)
        assert (row["risk_rank"], row["risk_tier"]) == (
            rank,
            tier_for_rank(rank, len(rows)),
        )
