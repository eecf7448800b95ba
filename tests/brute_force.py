"""Brute-force reference implementations, written from the algorithm definitions, used to verify results."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from itertools import combinations

import numpy as np


def round_half_up(value, decimals):
    return float(
        Decimal(repr(float(value))).quantize(Decimal(10) ** -decimals, ROUND_HALF_UP)
    )


def format_cell_name(cell):
    return f"{cell[0]:.1f}_{cell[1]:.1f}"


def tier_for_rank(rank, count):
    percent_rank = (rank - 1) / max(count - 1, 1)
    return ["Critical", "High", "Moderate", "Low"][
        sum(percent_rank >= cutoff for cutoff in (0.15, 0.35, 0.60))
    ]


def haversine_km(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def roc_auc(labels, scores):
    negatives = np.sort(scores[labels == 0])
    negatives_below = (
        sum(
            np.searchsorted(negatives, scores[labels == 1], side)
            for side in ("left", "right")
        )
        / 2
    )
    return negatives_below.mean() / len(negatives)


def silhouette_scores(points, labels):
    """Return the silhouette score of each point, using squared Euclidean distance."""
    clusters, cluster_idx = np.unique(labels, return_inverse=True)
    one_hot = np.eye(len(clusters))[cluster_idx]
    sq_norms = (points**2).sum(axis=1)
    totals = (
        sq_norms[:, None] * one_hot.sum(axis=0)
        + sq_norms @ one_hot
        - 2 * points @ (points.T @ one_hot)
    )
    means = totals / np.maximum(one_hot.sum(axis=0) - one_hot, 1)
    a = means[one_hot == 1]
    b = np.where(one_hot == 1, np.inf, means).min(axis=1)
    return np.where(
        (one_hot.sum(axis=0)[cluster_idx] == 1) | np.isclose(a, b, rtol=1e-12),
        0,
        (b - a) / np.maximum(a, b),
    )


def cell_means(points, cell_size=5):
    """Return the mean concentration per grid cell, skipping null or non-finite values and negative concentrations."""
    values_by_cell = defaultdict(list)
    for point in points:
        lat, lon, value = (
            point[name]
            for name in ("latitude", "longitude", "microplastic_concentration")
        )
        if (
            all(
                number is not None and math.isfinite(number)
                for number in (lat, lon, value)
            )
            and value >= 0
        ):
            values_by_cell[
                float(round(lat / cell_size) * cell_size),
                float(round(lon / cell_size) * cell_size),
            ].append(value)
    return {
        cell: math.fsum(values) / len(values) for cell, values in values_by_cell.items()
    }


class ReferenceGraph:
    """In-memory proximity graph of grid cells, built from {(lat, lon): concentration}."""

    def __init__(self, concentration, radius=8, neighbours=6, without=()):
        self.concentration = concentration
        cells = sorted(concentration)
        positions = np.array(cells)
        self.weights = {cell: {} for cell in cells if cell not in without}
        for cell in self.weights:
            sq_distances = ((positions - cell) ** 2).sum(axis=1)
            in_radius = np.flatnonzero((sq_distances > 0) & (sq_distances <= radius**2))
            for neighbour in (
                cells[i]
                for i in in_radius[np.argsort(sq_distances[in_radius], kind="stable")][
                    :neighbours
                ]
            ):
                if neighbour not in without:
                    weight = (concentration[cell] + concentration[neighbour]) / 2
                    self.weights[cell][neighbour] = self.weights[neighbour][cell] = (
                        weight
                    )
        self.nodes = list(self.weights)
        self.links = [(a, b) for a in self.nodes for b in self.weights[a] if a < b]
        self.strength = {node: sum(self.weights[node].values()) for node in self.nodes}

    def hops(self, *sources):
        """Return {node: (hop count, nearest source)} for reachable nodes by BFS. Ties go to the smallest source."""
        visited = frontier = {source: (0, source) for source in sources}
        while frontier:
            next_frontier = {}
            for node, (hops, source) in frontier.items():
                for neighbour in self.weights[node]:
                    if neighbour not in visited:
                        next_frontier[neighbour] = min(
                            next_frontier.get(neighbour, (hops + 1, source)),
                            (hops + 1, source),
                        )
            visited = visited | next_frontier
            frontier = next_frontier
        return visited

    @cached_property
    def components(self):
        """Connected components as node sets, ordered by descending size and then by smallest node."""
        components, visited = [], set()
        for node in self.nodes:
            if node not in visited:
                components.append(set(self.hops(node)))
                visited |= components[-1]
        return sorted(components, key=lambda nodes: -len(nodes))

    @cached_property
    def hop_counts(self):
        """Unordered pair counts by hop distance in the largest component, using a reachability bitset per node."""
        reachable = {node: 1 << i for i, node in enumerate(self.components[0])}
        counts = Counter()
        while sum(counts.values()) < math.comb(len(reachable), 2):
            expanded = dict(reachable)
            for node in reachable:
                for neighbour in self.weights[node]:
                    expanded[node] |= reachable[neighbour]
            counts[len(counts) + 1] = (
                sum(
                    (expanded[node] ^ reachable[node]).bit_count() for node in reachable
                )
                // 2
            )
            reachable = expanded
        return counts

    @property
    def path_length(self):
        return sum(hops * n_pairs for hops, n_pairs in self.hop_counts.items()) / max(
            sum(self.hop_counts.values()), 1
        )

    def pagerank(self, tolerance=1e-6, max_iterations=100):
        n_nodes = len(self.nodes)
        rank = dict.fromkeys(self.nodes, 1 / n_nodes)
        for _ in range(max_iterations):
            dangling_share = (
                sum(rank[node] for node in self.nodes if not self.strength[node])
                / n_nodes
            )
            prev_rank, rank = rank, {}
            for node in self.nodes:
                inflow = sum(
                    prev_rank[n] * w / self.strength[n]
                    for n, w in self.weights[node].items()
                    if w
                )
                rank[node] = 0.15 / n_nodes + 0.85 * (inflow + dangling_share)
            if (
                sum(abs(rank[node] - prev_rank[node]) for node in self.nodes)
                < n_nodes * tolerance
            ):
                break
        return rank

    @cached_property
    def converged_pagerank(self):
        return self.pagerank(0, 120)

    @cached_property
    def betweenness(self):
        costs = {
            node: max(round(round_half_up(self.concentration[node], 6) * 1e6), 1)
            for node in self.nodes
        }
        centrality = dict.fromkeys(self.nodes, 0.0)
        for source in self.nodes:
            distance, parents, path_counts, queue = (
                {},
                defaultdict(list),
                {},
                [(0, source, source)],
            )
            while queue:
                length, node, parent = heapq.heappop(queue)
                if node not in distance:
                    distance[node] = length
                    for neighbour in self.weights[node]:
                        if neighbour not in distance:
                            heapq.heappush(
                                queue,
                                (
                                    length + costs[node] + costs[neighbour],
                                    neighbour,
                                    node,
                                ),
                            )
                if length == distance[node] and node != source:
                    parents[node].append(parent)
            for node in distance:
                path_counts[node] = (
                    sum(path_counts[parent] for parent in parents[node]) or 1
                )
            dependency = defaultdict(float)
            for node in reversed(distance):
                for parent in parents[node]:
                    dependency[parent] += (
                        path_counts[parent] / path_counts[node] * (1 + dependency[node])
                    )
                centrality[node] += dependency[node] * (node != source)
        n_pairs = (len(self.nodes) - 1) * (len(self.nodes) - 2)
        return {
            node: value / n_pairs if n_pairs else 0.0
            for node, value in centrality.items()
        }

    def clustering(self):
        max_weight = max((self.weights[a][b] for a, b in self.links), default=0)
        coefficients = {}
        for node, edges in self.weights.items():
            pairs = list(combinations(edges, 2))
            total = sum(
                math.cbrt(edges[a] * edges[b] * self.weights[a].get(b, 0))
                for a, b in pairs
            )
            coefficients[node] = (
                total / max_weight / len(pairs) if pairs and max_weight else 0.0
            )
        return coefficients

    def modularity(self, community):
        total = sum(self.strength.values())
        community_strength = Counter()
        for node in self.nodes:
            community_strength[community[node]] += self.strength[node]
        internal_weight = sum(
            2 * self.weights[a][b]
            for a, b in self.links
            if community[a] == community[b]
        )
        return internal_weight / total - sum(
            (strength / total) ** 2 for strength in community_strength.values()
        )

    def louvain_modularity(self):
        """Return the modularity achieved by sequential Louvain, visiting the nodes in order."""
        total, weights = sum(self.strength.values()), self.weights
        membership = {node: node for node in self.nodes}
        while True:
            community = {node: node for node in weights}
            strength = {node: sum(edges.values()) for node, edges in weights.items()}
            community_strength, moved = dict(strength), True
            while moved:
                moved = False
                for node, edges in weights.items():
                    community_strength[community[node]] -= strength[node]
                    weight_to_community = Counter({community[node]: 1e-9})
                    for neighbour, weight in edges.items():
                        weight_to_community[community[neighbour]] += weight * (
                            neighbour != node
                        )
                    best = max(
                        (w - strength[node] * community_strength[label] / total, label)
                        for label, w in weight_to_community.items()
                    )[1]
                    community_strength[best] += strength[node]
                    moved, community[node] = moved or best != community[node], best
            if len(set(community.values())) == len(weights):
                return self.modularity(membership)
            membership = {
                node: community[supernode] for node, supernode in membership.items()
            }
            aggregated = {label: Counter() for label in community.values()}
            for node, edges in weights.items():
                for neighbour, weight in edges.items():
                    aggregated[community[node]][community[neighbour]] += weight
            weights = aggregated

    @cached_property
    def risk(self):
        """One row per node with unrounded metrics, sorted by descending risk score."""
        pagerank = self.pagerank()
        n_nodes = len(self.nodes)
        rows = []
        for node in self.nodes:
            row = {
                "node_id": format_cell_name(node),
                "lat": node[0],
                "lon": node[1],
                "avg_concentration": self.concentration[node],
                "pagerank": pagerank[node],
                "betweenness": self.betweenness[node],
                "degree_centrality": (
                    len(self.weights[node]) / (n_nodes - 1) if n_nodes > 1 else 1.0
                ),
            }
            rows.append(row | {"spread_risk_score": risk_score(row)})
        rows.sort(key=lambda row: -row["spread_risk_score"])
        return [
            row | {"risk_rank": i, "risk_tier": tier_for_rank(i, n_nodes)}
            for i, row in enumerate(rows, start=1)
        ]

    @cached_property
    def published(self):
        decimals = {
            "avg_concentration": 3,
            "pagerank": 6,
            "betweenness": 6,
            "degree_centrality": 4,
        }
        return [
            row
            | {
                name: round_half_up(row[name], places)
                for name, places in decimals.items()
            }
            for row in self.risk
        ]

    @cached_property
    def bridges(self):
        betweenness_cutoff = float(
            np.percentile([row["betweenness"] for row in self.published], 80)
        )
        concentration_cutoff = float(
            np.median([row["avg_concentration"] for row in self.published])
        )
        bridge_rows = [
            row
            for row in self.published
            if row["betweenness"] > betweenness_cutoff
            and row["avg_concentration"] > concentration_cutoff
        ]
        cutoffs = {
            "betweenness_cutoff": betweenness_cutoff,
            "concentration_cutoff": concentration_cutoff,
        }
        return [
            row | cutoffs | {"bridge_rank": i}
            for i, row in enumerate(bridge_rows, start=1)
        ]

    def summary(self):
        """Return all summary metrics except the community count, which depends on the detected partition."""
        tier_counts = Counter(row["risk_tier"] for row in self.risk)
        ranking_metrics = {
            "influence": "pagerank",
            "bridge": "betweenness",
            "risk": "spread_risk_score",
        }
        return {
            "total_nodes": len(self.nodes),
            "total_edges": len(self.links),
            "critical_zones": tier_counts["Critical"],
            "high_risk_zones": tier_counts["High"],
            "avg_path_length": round_half_up(self.path_length, 2),
            **{
                f"top_{kind}_node": self.top(metric, 1)[0]["node_id"]
                for kind, metric in ranking_metrics.items()
            },
            "bridge_count": len(self.bridges),
            "bridge_nodes": [
                row["node_id"] for row in self.bridges if row["bridge_rank"] <= 5
            ],
            "graph_density": round_half_up(
                len(self.links) / max(math.comb(len(self.nodes), 2), 1), 4
            ),
        }

    def top(self, metric, limit):
        ranked_rows = sorted(self.published, key=lambda row: -row[metric])
        return [
            row | {"list_rank": i} for i, row in enumerate(ranked_rows[:limit], start=1)
        ]


def risk_score(row):
    weights = {
        "avg_concentration": 0.004,
        "pagerank": 3,
        "betweenness": 0.2,
        "degree_centrality": 0.1,
    }
    return round_half_up(sum(weight * row[name] for name, weight in weights.items()), 6)
