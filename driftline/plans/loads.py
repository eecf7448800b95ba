"""Idempotent incremental loads into clean tables. Batches may be replayed or arrive out of order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.times import utc_date
from driftline.operators.latest import filter_newer_than_stored
from driftline.operators.lookup import LookupTable
from driftline.runtime import run_concurrently, stage_to_parquet, union_all
from driftline.schemas import (
    CSV_READINGS_SCHEMA,
    PIXEL_MEASURES,
    POSITION_COLUMNS,
    TABLES,
    schema_to_ddl,
    double_columns_ddl,
)
from driftline.sources import buoys, csv_files, satellite
from driftline.sources.buoys import (
    OBSERVATION_KEY,
    OBSERVATION_VALUE_COLUMNS,
    REPORT_ORDER,
)
from driftline.sources.incremental import IncrementalStore, TableSpec, TableWriter


def _with_obs_date(df: DataFrame) -> DataFrame:
    return df.withColumn("obs_date", utc_date("observed_at"))


class UploadedReadingsStore(IncrementalStore):
    """Typed readings parsed from uploaded CSV files. Re-uploading a file does not duplicate its lines."""

    TABLES = {
        "readings": TableSpec(
            f"line_id bigint, file_name string, {schema_to_ddl(CSV_READINGS_SCHEMA)}"
        ),
        "quarantine": TableSpec(
            f"{schema_to_ddl(TABLES['reading_lines'])}, reason string"
        ),
        "files": TableSpec("file_name string"),
    }

    def load(self, lines_df: DataFrame) -> None:
        """Append lines that are not yet stored. Lines are keyed by file name and line ID, so no batch ID is needed."""
        self.apply(uuid.uuid4().hex, lines_df)

    def merge(self, batch_df: DataFrame, write: TableWriter) -> None:
        batch_files_df = batch_df.select("file_name").distinct()
        stored_files_df = self.read("files")
        # Only deduplicate against stored lines if the batch contains a previously loaded file.
        if not batch_files_df.join(stored_files_df, "file_name", "left_semi").isEmpty():
            key_cols = ["file_name", "line_id"]
            stored_df = union_all(
                [
                    self.read(table).select(key_cols)
                    for table in ("readings", "quarantine")
                ]
            )
            batch_df = batch_df.join(
                LookupTable.measured(batch_files_df).join(
                    stored_df, ["file_name"], "left_semi"
                ),
                key_cols,
                "left_anti",
            )
        classified_df = stage_to_parquet(csv_files.classify_lines(batch_df))
        run_concurrently(
            self.spark,
            lambda: write("readings", csv_files.accepted_readings(classified_df)),
            lambda: write("quarantine", csv_files.rejected_lines(classified_df)),
            lambda: write(
                "files", batch_files_df.join(stored_files_df, "file_name", "left_anti")
            ),
        )


class BuoyObservationsStore(IncrementalStore):
    """The buoy feed, deduplicated by buoy and observation time. Corrections are applied as upserts."""

    TABLES = {
        "observations": TableSpec(
            f"{schema_to_ddl(TABLES['buoy_reports'])}, obs_date date", OBSERVATION_KEY
        ),
        "quarantine": TableSpec(
            f"{schema_to_ddl(TABLES['buoy_reports'])}, reason string", ("report_id",)
        ),
    }

    def merge(self, batch_df: DataFrame, write: TableWriter) -> None:
        stored_df = self.read_matching(
            "observations", _with_obs_date(batch_df), OBSERVATION_KEY
        )
        upserts_df = filter_newer_than_stored(
            _with_obs_date(buoys.latest_reports(batch_df)),
            stored_df,
            OBSERVATION_KEY,
            REPORT_ORDER,
        )
        rejected_df = buoys.rejected_observations(batch_df).distinct()
        run_concurrently(
            self.spark,
            lambda: write("observations", upserts_df),
            lambda: write("quarantine", rejected_df),
        )

    def observations(self) -> DataFrame:
        return self.read("observations").select(
            *OBSERVATION_KEY, "report_id", *OBSERVATION_VALUE_COLUMNS, "received_at"
        )


class BuoyHistory(IncrementalStore):
    """The logger archive with upserts from the live feed; ``merge_action`` records which sources contained the key."""

    TABLES = {
        "history": TableSpec(
            f"""buoy_id bigint, observed_at timestamp, merge_action string, {double_columns_ddl(*OBSERVATION_VALUE_COLUMNS)},
                received_at timestamp, report_id bigint, obs_date date""",
            OBSERVATION_KEY,
        ),
        "quarantine": TableSpec(
            f"{schema_to_ddl(TABLES['buoy_archive'])}, reason string"
        ),
    }

    def seed(self, archive_df: DataFrame) -> None:
        """Initialise the history table from the valid archive records."""

        def write_archive(write: TableWriter) -> None:
            standardised_df = stage_to_parquet(buoys.standardise_archive(archive_df))
            # A null received_at sorts first, so any live report supersedes the archive row.
            valid_df = _with_obs_date(
                buoys.deduplicate_archive(standardised_df)
            ).selectExpr(
                "*",
                "'kept' AS merge_action",
                "timestamp(NULL) AS received_at",
                "bigint(NULL) AS report_id",
            )
            rejected_df = buoys.rejected_observations(standardised_df)
            run_concurrently(
                self.spark,
                lambda: write("history", valid_df),
                lambda: write("quarantine", rejected_df),
            )

        self._seed(write_archive)

    def merge(self, batch_df: DataFrame, write: TableWriter) -> None:
        stored_df = self.read_matching(
            "history", _with_obs_date(batch_df), OBSERVATION_KEY
        )
        versions_df = stored_df.select(
            *OBSERVATION_KEY,
            "merge_action",
            F.struct(*REPORT_ORDER).alias("stored_version"),
        )
        joined_df = _with_obs_date(buoys.latest_reports(batch_df)).join(
            versions_df, list(OBSERVATION_KEY), "left"
        )
        upserts_df = joined_df.filter(
            F.isnull("stored_version")
            | (F.struct(*REPORT_ORDER) > F.col("stored_version"))
        )
        merge_action = F.expr(
            "if(merge_action IN ('kept', 'updated'), 'updated', 'inserted')"
        )
        write("history", upserts_df.withColumn("merge_action", merge_action))

    def history(self) -> DataFrame:
        return self.read("history").select(
            *OBSERVATION_KEY, "merge_action", *OBSERVATION_VALUE_COLUMNS
        )


class SatellitePixels(IncrementalStore):
    """Unpacked satellite pixels. A newer tile version replaces all stored pixels of the previous version."""

    TABLES = {
        "pixels": TableSpec(
            f"""obs_date date, south_lat int, west_lon int, produced_at timestamp, tile_id bigint, pixel_no int,
                {double_columns_ddl(*POSITION_COLUMNS, *PIXEL_MEASURES)}""",
            satellite.TILE_KEY,
        )
    }

    def merge(self, batch_df: DataFrame, write: TableWriter) -> None:
        # Always store a tile's first pixel as a version marker, so versions with no measurements are also tracked.
        versions_df = self.read_matching("pixels", batch_df, satellite.TILE_KEY).filter(
            "pixel_no = 0"
        )
        upserts_df = filter_newer_than_stored(
            satellite.latest_tiles(batch_df),
            versions_df,
            satellite.TILE_KEY,
            satellite.TILE_VERSION_ORDER,
        )
        write(
            "pixels",
            satellite.unpack_tiles(upserts_df).filter(
                satellite.has_measure() | (F.col("pixel_no") == 0)
            ),
        )

    def pixels(self) -> DataFrame:
        return satellite.measured_pixels(self.read("pixels"))
