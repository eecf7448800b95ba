"""Ingest the stream of readings and generate hotspot alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.grid import DEGREE_CELL_COLUMNS, with_degree_cell
from driftline.functions.numbers import all_finite, replace_nan_with_null
from driftline.functions.times import utc_date
from driftline.models.labels import exact_threshold, exceeds_threshold
from driftline.runtime import create_literal_dataframe
from driftline.schemas import (
    CONCENTRATION,
    POSITION_COLUMNS,
    READING_NUMERIC_COLUMNS,
    TABLES,
    schema_to_ddl,
)
from driftline.sources.incremental import IncrementalStore, TableSpec, TableWriter
from driftline.sources.releases import Output


def deduplicate_new_readings(
    batch_df: DataFrame, store: IncrementalStore, table: str
) -> DataFrame:
    """Deduplicate a batch by ``reading_id`` and drop readings that are already stored.

    Duplicates share an observation date, so only the months in the batch need to be checked.
    """
    stored_ids_df = store.read_matching(table, batch_df, ["reading_id"]).select(
        "reading_id"
    )
    return batch_df.dropDuplicates(["reading_id"]).join(
        stored_ids_df, "reading_id", "left_anti"
    )


class LandedReadingsStore(IncrementalStore):
    """Stores readings with their arrival delay in days, dropping duplicates no matter how late they arrive."""

    TABLES = {
        "readings": TableSpec(
            f"{schema_to_ddl(TABLES['sensor_readings'])}, delay_days int"
        )
    }

    def merge(self, batch_df: DataFrame, write: TableWriter) -> None:
        new_readings_df = replace_nan_with_null(
            deduplicate_new_readings(batch_df, self, "readings"),
            READING_NUMERIC_COLUMNS,
        )
        write(
            "readings",
            new_readings_df.withColumn(
                "delay_days", F.datediff(utc_date("received_at"), "obs_date")
            ),
        )


class HotspotAlertsStore(IncrementalStore):
    """Stores one alert per cell and day in which a reading exceeded the persisted threshold."""

    TABLES = {
        "counted": TableSpec(
            f"""reading_id bigint, grid_lat double, grid_lon double, obs_date date,
                {CONCENTRATION} double, received_at timestamp"""
        ),
        "alerts": TableSpec(
            """grid_lat double, grid_lon double, obs_date date,
               hotspot_readings bigint, peak_concentration double, first_received_at timestamp""",
            (*DEGREE_CELL_COLUMNS, "obs_date"),
        ),
    }
    INPUT_COLUMNS = (
        "reading_id",
        "obs_date",
        *POSITION_COLUMNS,
        CONCENTRATION,
        "received_at",
    )

    def _threshold_output(self) -> Output:
        return Output(self.spark, f"{self.output.root}/threshold")

    def fix_threshold(self, history_df: DataFrame) -> None:
        """Compute and persist the exact hotspot threshold from historical readings. Restarts keep the original value."""
        threshold_store = self._threshold_output()
        if not threshold_store.releases():
            row = (exact_threshold(history_df),)
            with threshold_store.publish() as release:
                release.write(
                    "threshold",
                    create_literal_dataframe(
                        self.spark, [row], "hotspot_threshold double"
                    ),
                )

    def threshold(self) -> float | None:
        return self._threshold_output().current().read("threshold").first()[0]

    def merge(self, batch_df: DataFrame, write: TableWriter) -> None:
        valid_df = batch_df.filter("obs_date IS NOT NULL").filter(
            all_finite(*POSITION_COLUMNS, CONCENTRATION)
        )
        hotspots_df = with_degree_cell(
            valid_df.filter(
                exceeds_threshold(F.col(CONCENTRATION), self.threshold()) == 1
            )
        )
        new_hotspots_df = write(
            "counted", deduplicate_new_readings(hotspots_df, self, "counted")
        )

        key_columns = list(self.TABLES["alerts"].key)
        new_alerts_df = new_hotspots_df.selectExpr(
            *key_columns,
            "1L AS hotspot_readings",
            f"{CONCENTRATION} AS peak_concentration",
            "received_at AS first_received_at",
        )
        stored_alerts_df = self.read_matching("alerts", new_hotspots_df, key_columns)
        by_cell_day = new_alerts_df.unionByName(stored_alerts_df).groupBy(key_columns)
        alerts_df = by_cell_day.agg(
            F.sum("hotspot_readings").alias("hotspot_readings"),
            F.max("peak_concentration").alias("peak_concentration"),
            F.min("first_received_at").alias("first_received_at"),
        )
        write("alerts", alerts_df)
