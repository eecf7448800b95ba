"""Build the proximity network of grid cells."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.functions.grid import block_index, cell_label
from driftline.network.cells import CELL_COLUMNS, ZONE_SIZE
from driftline.operators.lookup import LookupTable
from driftline.runtime import checkpoint_dataframe, estimate_num_partitions, union_all

LINK_ENDPOINT_COLUMNS = ("source_lat", "source_lon", "target_lat", "target_lon")

# Minimum initial radius of the neighbour search, in cells, and the factor by which it grows on each retry.
_MIN_SEARCH_RADIUS = 3
_RADIUS_GROWTH_FACTOR = 6

# Small inputs expand into many pairs, so tasks are sized by node count rather than by bytes.
_NODES_PER_TASK = 50_000

# Small networks are grouped into bundles of about this many nodes, which share tiles.
_NODES_PER_BUNDLE = 10_000

_DISTANCE_SQL = "sqrt(pow(source_lat - target_lat, 2) + pow(source_lon - target_lon, 2)) AS distance"
_MILLIONTHS_SQL = "greatest(rint(round(avg_concentration, 6) * 1e6), 1) AS millionths"


@dataclass(frozen=True)
class NetworkSettings:
    """Settings for linking each cell to its ``neighbours`` nearest cells within ``radius`` planar degrees."""

    cell_size: float = ZONE_SIZE
    radius: float = 8.0
    neighbours: int = 6

    def __post_init__(self) -> None:
        if not (self.cell_size > 0 and self.radius > 0 and self.neighbours > 0):
            raise ValueError(
                "Cell size, link radius and neighbour count must be positive"
            )

    @property
    def reach(self) -> float:
        """The link radius in cells."""
        return round(self.radius / self.cell_size, 9)


@dataclass(frozen=True)
class Network:
    """One or more undirected networks, stored as a checkpointed DataFrame with one row per node.

    In addition to the cell columns, each node has:

    * ``network`` and ``network_size``, the network that it belongs to and that network's node count;
    * ``id``, which is unique across networks and increases in node order (by ``lat``, then ``lon``);
    * ``grid_row`` and ``grid_col``, its grid indices;
    * ``links``, its adjacency list: each neighbour's ``id``, ``lat`` and ``lon``, and the link's ``weight`` and ``length``;
    * ``degree`` and ``strength``, its link count and total link weight.

    Adjacency lists are bounded for any input: in the plane, a node is among the k nearest neighbours of at most 6k nodes.
    """

    nodes: DataFrame
    settings: NetworkSettings
    network_count: int
    node_count: int

    @classmethod
    def of(
        cls,
        linked_nodes: DataFrame,
        sizes: LookupTable,
        node_count: int,
        settings: NetworkSettings,
    ) -> Network:
        """Create a checkpointed network from nodes with ``links`` and a lookup of each ``network_size``."""
        degree_columns = {
            "degree": F.expr("bigint(size(links))"),
            "strength": F.expr(
                "aggregate(links.weight, 0D, (total, weight) -> total + weight)"
            ),
        }
        nodes = checkpoint_dataframe(
            sizes.join(linked_nodes, ["network"]).withColumns(degree_columns)
        )
        return cls(nodes, settings, sizes.max_rows, node_count)

    @property
    def partitions(self) -> int:
        return estimate_num_partitions(self.spark, self.node_count, _NODES_PER_TASK)

    @property
    def bundle(self) -> Column:
        """The bundle (hash bucket) of a row's ``network``."""
        return F.pmod(
            F.xxhash64("network"), F.lit(self.node_count // _NODES_PER_BUNDLE + 1)
        )

    @property
    def spark(self) -> SparkSession:
        return self.nodes.sparkSession

    def attach(
        self, df: DataFrame, network_stats: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to ``network_stats``, which must have at most one row per network."""
        return LookupTable(network_stats, self.network_count).join(df, ["network"], how)

    def with_totals(self, df: DataFrame, *agg_exprs: str) -> DataFrame:
        """Evaluate SQL aggregates over each network's nodes and join the results to ``df``."""
        return self.attach(
            df, self.nodes.groupBy("network").agg(*map(F.expr, agg_exprs))
        )

    def arcs(self) -> DataFrame:
        """Return each link in both directions, from ``src`` to ``dst``, with endpoint coordinates and ``distance``."""
        return self.nodes.selectExpr(
            "network",
            "id AS src",
            "lat AS source_lat",
            "lon AS source_lon",
            "inline(links) AS (dst, target_lat, target_lon, weight, length)",
        ).selectExpr("*", _DISTANCE_SQL)

    def links(self) -> DataFrame:
        """Return each link once (``src < dst``), with its endpoint labels as ``source`` and ``target``."""
        labels = {
            end: cell_label(f"{end}_lat", f"{end}_lon", self.settings.cell_size)
            for end in ("source", "target")
        }
        return self.arcs().filter("src < dst").withColumns(labels)

    def without(self, removed: DataFrame) -> Network:
        """Return the subgraph induced by the nodes whose ``id`` is not in ``removed``; no new links are added."""
        removed_arcs = self.arcs().join(
            removed.selectExpr("id AS dst"), "dst", "left_semi"
        )
        removed_neighbours = removed_arcs.groupBy(F.col("src").alias("id")).agg(
            F.collect_list("dst").alias("lost")
        )
        remaining_nodes = self.nodes.join(removed, "id", "left_anti").drop(
            "network_size"
        )
        remaining_links = F.expr(
            "filter(links, link -> array_contains(lost, link.id) IS NOT TRUE)"
        )
        linked_nodes = remaining_nodes.join(
            removed_neighbours, "id", "left"
        ).withColumn("links", remaining_links)
        return Network.of(
            linked_nodes.drop("lost"),
            *_sizes(checkpoint_dataframe(remaining_nodes.select("network"))),
            self.settings,
        )


def _sizes(nodes: DataFrame) -> tuple[LookupTable, int]:
    """Return a lookup of each ``network_size`` and the total node count, given checkpointed nodes."""
    sizes = nodes.groupBy("network").agg(F.expr("count(*) AS network_size"))
    network_count, node_count = sizes.selectExpr(
        "count(*)", "coalesce(sum(network_size), 0)"
    ).first()
    return LookupTable(sizes, network_count), node_count


def _with_grid_indices(cells: DataFrame, cell_size: float) -> DataFrame:
    network_cells = (
        cells if "network" in cells.columns else cells.withColumn("network", F.lit(0))
    )
    return network_cells.selectExpr(
        "*",
        f"rint(lat / {cell_size}D) AS grid_row",
        f"rint(lon / {cell_size}D) AS grid_col",
    )


def _join_within_radius(
    query_cells: DataFrame, cells: DataFrame, radius: float, extra_columns: list[str]
) -> DataFrame:
    """Join each query cell to the cells of its network within ``radius`` cells, including itself.

    The grid is divided into blocks of side ``radius``, and each query cell is joined to the surrounding 3x3 blocks.
    A block holds at most ``ceil(radius) ** 2`` cells, so there are no hot join keys.
    """
    block_columns = {
        "block_row": block_index("grid_row", radius),
        "block_col": block_index("grid_col", radius),
    }
    columns = ["grid_row", "grid_col", *extra_columns]
    candidates = cells.withColumns(block_columns).selectExpr(
        "network", *block_columns, *[f"{name} AS other_{name}" for name in columns]
    )
    query_blocks = (
        query_cells.withColumns(block_columns)
        .selectExpr("*", "explode(sequence(0, 8)) AS step")
        .selectExpr(
            "network",
            "block_row + step div 3 - 1 AS block_row",
            "block_col + step % 3 - 1 AS block_col",
            *columns,
        )
    )
    squared_distance_sql = "pow(grid_row - other_grid_row, 2) + pow(grid_col - other_grid_col, 2) AS squared_gap"
    return (
        query_blocks.join(candidates, ["network", *block_columns])
        .selectExpr("*", squared_distance_sql)
        .filter(f"squared_gap <= {radius**2}D")
    )


def proximity_pairs(cells: DataFrame, settings: NetworkSettings) -> DataFrame:
    """Return every unordered pair of cells within the link radius; the grid bounds the number of pairs per cell."""
    indexed_cells = checkpoint_dataframe(_with_grid_indices(cells, settings.cell_size))
    query_cells = indexed_cells.repartition(
        estimate_num_partitions(
            cells.sparkSession, indexed_cells.count(), _NODES_PER_TASK
        ),
        *CELL_COLUMNS,
    )
    pairs = _join_within_radius(
        query_cells, indexed_cells, settings.reach, list(CELL_COLUMNS)
    )
    unique_pairs = pairs.filter(
        "lat < other_lat OR (lat = other_lat AND lon < other_lon)"
    )
    return (
        unique_pairs.select(*CELL_COLUMNS, "other_lat", "other_lon")
        .toDF(*LINK_ENDPOINT_COLUMNS)
        .selectExpr("*", _DISTANCE_SQL)
    )


def _search_radii(max_radius: float) -> list[float]:
    smaller_radius = max_radius / _RADIUS_GROWTH_FACTOR
    return (
        [*_search_radii(smaller_radius), max_radius]
        if smaller_radius >= _MIN_SEARCH_RADIUS
        else [max_radius]
    )


def _find_nearest_neighbours(
    nodes: DataFrame, settings: NetworkSettings, num_partitions: int
) -> DataFrame:
    """Pair each node with itself and its nearest neighbours as (``id``, ``other_id``), breaking ties by node order.

    The search radius starts small and expands only for nodes that still have too few neighbours. Those lie in sparse
    areas, so the number of candidate pairs stays linear in the node count however many cells the radius spans.
    """
    required_count = settings.neighbours + 1
    distance_rank = F.row_number().over(
        Window.partitionBy("id").orderBy("squared_gap", "other_id")
    )
    pending_nodes, results = nodes, []
    for radius in _search_radii(settings.reach):
        # The window reuses this partitioning.
        pending_nodes = pending_nodes.repartition(num_partitions, "id")
        nearest = (
            _join_within_radius(pending_nodes, nodes, radius, ["id"])
            .withColumn("place", distance_rank)
            .filter(f"place <= {required_count}")
        )
        neighbours = nearest.groupBy("id", "network", "grid_row", "grid_col").agg(
            F.expr("collect_list(other_id) AS picked")
        )
        if radius < settings.reach:
            neighbours = checkpoint_dataframe(neighbours)
            pending_nodes = neighbours.filter(f"size(picked) < {required_count}")
            neighbours = neighbours.filter(f"size(picked) = {required_count}")
        results.append(neighbours)
    return union_all(results).selectExpr("id", "explode(picked) AS other_id")


def build_network(
    cells: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> Network:
    """Build a k-nearest-neighbour graph from cells (``lat``, ``lon``, ``avg_concentration``, optionally ``network``).

    Two cells are linked if either is among the other's nearest neighbours. A link's weight is the mean concentration
    of its endpoints. Its ``length`` for shortest paths is proportional to the weight, but quantised to whole millionths
    (at least one per endpoint), so that sums are exact and paths of equal length compare equal.
    """
    sort_columns = ["network", *CELL_COLUMNS]
    sorted_cells = (
        _with_grid_indices(cells, settings.cell_size)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(sort_columns)
    )
    nodes = checkpoint_dataframe(
        sorted_cells.selectExpr(
            "*", "monotonically_increasing_id() AS id", _MILLIONTHS_SQL
        )
    )
    sizes, node_count = _sizes(nodes)
    num_partitions = estimate_num_partitions(
        cells.sparkSession, node_count, _NODES_PER_TASK
    )

    symmetric_pairs_sql = (
        "inline(array(struct(id, other_id), struct(other_id AS id, id AS other_id)))"
    )
    neighbour_attrs = nodes.selectExpr(
        "id AS other_id", "struct(id, lat, lon, avg_concentration, millionths) AS other"
    )
    pairs = (
        _find_nearest_neighbours(nodes, settings, num_partitions)
        .selectExpr(symmetric_pairs_sql)
        .repartition(num_partitions, "id")
        .distinct()
    )
    neighbours = (
        pairs.join(neighbour_attrs, "other_id")
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(other)) AS others"))
    )
    links_sql = """transform(filter(others, other -> other.id != id), other -> struct(
        other.id AS id, other.lat AS lat, other.lon AS lon,
        (avg_concentration + other.avg_concentration) / 2 AS weight, millionths + other.millionths AS length))"""
    linked_nodes = neighbours.join(nodes, "id").withColumn("links", F.expr(links_sql))
    return Network.of(
        linked_nodes.drop("others", "millionths"), sizes, node_count, settings
    )
