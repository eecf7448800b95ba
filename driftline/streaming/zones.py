"""Update the zone table incrementally as scored points arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.network.cells import (
    CELL_COLUMNS,
    ZONE_SIZE,
    cells_from_totals,
    aggregate_cluster_totals,
    with_node_id,
)
from driftline.runtime import checkpoint_dataframe
from driftline.schemas import NETWORK_POINTS_SCHEMA
from driftline.sources.incremental import IncrementalStore, TableSpec, TableWriter


class LiveZonesStore(IncrementalStore):
    """Stores the 5-degree zones, plus running totals per zone and cluster because means and modes are not additive."""

    TABLES = {
        "tallies": TableSpec(
            "lat double, lon double, cluster_label int, points bigint, concentration_sum double, hotspots bigint",
            CELL_COLUMNS,
        ),
        "zones": TableSpec(
            """node_id string, lat double, lon double,
               point_count bigint, avg_concentration double, hotspot_ratio double, cluster_label int""",
            ("node_id",),
        ),
    }
    INPUT_COLUMNS = tuple(NETWORK_POINTS_SCHEMA.names)

    def merge(self, batch_df: DataFrame, write: TableWriter) -> None:
        batch_totals_df = checkpoint_dataframe(
            aggregate_cluster_totals(batch_df, ZONE_SIZE)
        )
        stored_totals_df = self.read("tallies").join(
            batch_totals_df, list(CELL_COLUMNS), "left_semi"
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("points", "concentration_sum", "hotspots")
        ]
        updated_totals_df = write(
            "tallies",
            stored_totals_df.unionByName(batch_totals_df)
            .groupBy(*CELL_COLUMNS, "cluster_label")
            .agg(*sum_exprs),
        )
        write("zones", with_node_id(cells_from_totals(updated_totals_df), ZONE_SIZE))
