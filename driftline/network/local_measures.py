"""Graph metrics computed from each node's immediate neighbourhood: degree, triangles, density and modularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.network.graph import Network


def density() -> Column:
    """Return the ratio of actual to possible links, computed from ``total_nodes`` and ``total_edges``."""
    return F.expr(
        "if(total_nodes > 1, 2D * total_edges / total_nodes / (total_nodes - 1), 0D)"
    )


def degree_centrality() -> Column:
    """Return a node's degree divided by the number of other nodes in its network, or 1 for a single-node network."""
    return F.expr("if(network_size > 1, degree / (network_size - 1), 1D)")


def network_shape(network: Network) -> DataFrame:
    """Return each network's size, isolated node count, maximum degree, mean link distance and density."""
    total_distance_sql = "aggregate(links, 0D, (total, link) -> total + hypot(link.lat - lat, link.lon - lon))"
    network_stats = network.nodes.groupBy("network").agg(
        F.expr("count(*) AS total_nodes"),
        F.expr("sum(degree) div 2 AS total_edges"),
        F.expr("count_if(degree = 0) AS isolated_nodes"),
        F.expr("max(degree) AS max_degree"),
        F.expr(
            f"try_divide(sum({total_distance_sql}), sum(degree)) AS avg_link_distance"
        ),
    )
    return network_stats.withColumn("graph_density", density())


def clustering_coefficients(network: Network) -> DataFrame:
    """Return the nodes with ``triangle_count`` and the weighted ``clustering_coeff`` of Onnela et al. (2005).

    Each triangle is enumerated once, in ascending node id order. Degrees are bounded, so the join size stays
    linear in the number of links.
    """
    links = network.links()
    links_ab, links_bc, links_ac = (
        links.selectExpr(f"src AS {a}", f"dst AS {b}", f"weight AS {a}{b}")
        for a, b in ("ab", "bc", "ac")
    )
    triangles = links_ab.join(links_bc, "b").join(links_ac, ["a", "c"])
    triangle_nodes = triangles.selectExpr(
        "explode(array(a, b, c)) AS id", "cbrt(ab) * cbrt(bc) * cbrt(ac) AS intensity"
    )
    triangle_stats = triangle_nodes.groupBy("id").agg(
        F.expr("count(*) AS triangle_count"), F.expr("sum(intensity) AS intensity")
    )
    joined = network.with_totals(
        network.nodes.join(triangle_stats, "id", "left"),
        "max(array_max(links.weight)) AS heaviest",
    )
    return joined.selectExpr(
        *network.nodes.columns,
        "coalesce(triangle_count, 0) AS triangle_count",
        "least(coalesce(try_divide(2 * intensity, heaviest * degree * (degree - 1)), 0), 1) AS clustering_coeff",
    )


def modularity_terms(
    network: Network, members: DataFrame, label_column: str
) -> DataFrame:
    """Return link statistics and the modularity contribution for each network and ``label_column`` group."""
    arcs = members.selectExpr(
        "network", label_column, "posexplode_outer(links) AS (link_no, link)"
    )
    labelled_arcs = arcs.join(
        members.selectExpr("id", f"{label_column} AS other"),
        F.expr("link.id = id"),
        "left",
    )
    # An intra-group link appears as two arcs, and an isolated node as one row with a null link.
    flagged_arcs = labelled_arcs.selectExpr(
        "*", f"if(link IS NULL, NULL, {label_column} <=> other) AS inside"
    )
    group_stats = flagged_arcs.groupBy("network", label_column).agg(
        F.expr("count_if(coalesce(link_no, 0) = 0) AS node_count"),
        F.expr("count_if(inside) div 2 AS inside_edges"),
        F.expr("count_if(NOT inside) AS boundary_edges"),
        F.expr("sum(if(inside, link.weight, 0)) / 2 AS inside_weight"),
        F.expr("sum(if(NOT inside, link.weight, 0)) AS boundary_weight"),
    )
    stats_with_total = network.with_totals(
        group_stats, "nullif(sum(strength), 0) / 2 AS total"
    )
    term = F.expr(
        "inside_weight / total - pow((2 * inside_weight + boundary_weight) / (2 * total), 2)"
    )
    return stats_with_total.withColumn("modularity_term", term).drop("total")
