"""Incrementally updated Parquet tables for streaming and batch jobs.

Each load is published as one release, labelled with its load ID and containing only inserted or updated rows, so
write cost scales with the load rather than the table. All tables in a store are committed atomically. Loads are
idempotent: a duplicate, such as a replayed micro-batch, is detected and skipped. Recent releases are periodically
compacted so that reads do not slow down as loads accumulate.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftline.errors import InputError
from driftline.functions.times import year_month
from driftline.operators.lookup import LookupTable
from driftline.runtime import (
    checkpoint_dataframe,
    create_literal_dataframe,
    scratch_scope,
)
from driftline.sources.releases import MONTH_COLUMN, Output, Release
from driftline.sources.tables import read_binary_files

# Writes a load's rows to the named table and returns the persisted rows.
TableWriter = Callable[[str, DataFrame], DataFrame]

_COMPACTED_PREFIX = "compacted_from_"
_SEED = "seed"
_FILES = "files"


class TableSpec(NamedTuple):
    """Table schema and upsert key. A load replaces all rows with the same ``key``, or appends if there is no key.

    Tables with an ``obs_date`` column are partitioned by month, and all rows for a key must have the same date.
    """

    columns: str
    key: tuple[str, ...] = ()


class IncrementalStore(ABC):
    """Base class for incremental tables under one root path. Subclasses define the tables and merge logic."""

    TABLES: ClassVar[dict[str, TableSpec]]

    # Input columns used by ``merge``. Streaming queries cannot infer them, so they select only these explicitly.
    INPUT_COLUMNS: ClassVar[tuple[str, ...]] = ("*",)

    LOADS_PER_COMPACTION: ClassVar[int] = 30

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.output = Output(spark, root)

    @abstractmethod
    def merge(self, load_df: DataFrame, write: TableWriter) -> None:
        """Write the rows that ``load_df`` inserts or updates. Reads during the merge see the previous snapshot."""

    def apply(self, load_id: str, load_df: DataFrame) -> None:
        """Merge a load idempotently, skipping it if ``load_id`` has already been applied."""
        if load_id in (_SEED, _FILES) or load_id.startswith(_COMPACTED_PREFIX):
            raise ValueError(f"The load id {load_id!r} is reserved")
        if not self.output.find(load_id):
            self._publish(load_id, lambda write: self.merge(load_df, write))
        self._compact_if_due()

    def apply_new_files(
        self, path: str, read_files: Callable[[list[str]], DataFrame]
    ) -> None:
        """Read the unprocessed files at ``path`` with ``read_files`` and merge them as a single load.

        Raises ``InputError`` if a processed file has changed, because its original rows cannot be rolled back.
        """
        files_df = read_binary_files(self.spark, path).selectExpr(
            "path", "xxhash64(length, modificationTime) AS version"
        )
        manifest_paths = [
            release.path(_FILES)
            for release in self.output.releases()
            if release.label == _FILES
        ]
        processed_df = (
            self.spark.read.schema(files_df.schema)
            .parquet(*manifest_paths)
            .toDF("path", "merged_version")
        )
        pending_df = checkpoint_dataframe(
            files_df.join(processed_df, "path", "left").filter(
                "version IS DISTINCT FROM merged_version"
            )
        )
        if changed_file := pending_df.filter("merged_version IS NOT NULL").first():
            raise InputError(
                f"{changed_file.path} has changed since it was loaded; deliver new rows in new files"
            )
        if new_paths := pending_df.select("path").toArrow()["path"].to_pylist():
            load_df = read_files(new_paths)
            self._publish(
                _FILES,
                lambda write: self.merge(load_df, write),
                **{_FILES: pending_df.select(files_df.columns)},
            )
        self._compact_if_due()

    def read(self, table: str) -> DataFrame:
        """Return the current snapshot of a table."""
        return self._rows(table, self._live_releases())

    def read_matching(
        self,
        table: str,
        load_df: DataFrame,
        join_keys: Sequence[str],
        window_days: int = 0,
    ) -> DataFrame:
        """Return current rows matching ``load_df`` on ``join_keys``, whose values must be immutable per table key.

        Only dates within ``window_days`` of an ``obs_date`` in the load are read. For typical load sizes, rows are
        filtered during the scan, which avoids shuffling the table.
        """
        releases = self._live_releases()
        if not releases:
            return self._rows(table, releases)
        load_keys_df = checkpoint_dataframe(
            load_df.select(*dict.fromkeys([*join_keys, "obs_date"])).distinct()
        )
        date_range_sql = f"explode_outer(sequence(obs_date - {window_days}, obs_date + {window_days})) AS day"
        dates_df = (
            load_keys_df.select("obs_date")
            .distinct()
            .selectExpr(date_range_sql)
            .distinct()
        )
        date_rows = dates_df.select(year_month("day"), F.unix_date("day")).collect()
        date_list_sql = (
            ", ".join(
                f"date_from_unix_date({day})" for _, day in date_rows if day is not None
            )
            or "NULL"
        )
        partition_filter = F.col(MONTH_COLUMN).isin(
            list({month for month, _ in date_rows})
        )
        scan_filter = partition_filter & F.expr(
            f"obs_date IS NULL OR obs_date IN ({date_list_sql})"
        )
        key_lookup = LookupTable(
            load_keys_df.select(*join_keys).distinct(), load_keys_df.count()
        )
        return self._rows(
            table,
            releases,
            lambda df: key_lookup.join(df.filter(scan_filter), join_keys, "left_semi"),
        )

    def changes(self, table: str, load_id: str) -> DataFrame:
        """Return the rows written to a table by the given load."""
        release = self.output.find(load_id)
        return self._rows(table, [release] if release else [])

    def compact(self, start_release: int = 1) -> None:
        """Compact releases from ``start_release`` onwards (all by default) into one that supersedes them."""
        releases_to_compact = [
            release
            for release in self._live_releases()
            if release.number >= start_release
        ]

        def rewrite_tables(write: TableWriter) -> None:
            for table in self.TABLES:
                write(table, self._rows(table, releases_to_compact))

        self._publish(f"{_COMPACTED_PREFIX}{start_release}", rewrite_tables)

    def _compact_if_due(self) -> None:
        uncompacted_releases = [
            release
            for release in self._live_releases()
            if not release.label.startswith(_COMPACTED_PREFIX)
        ]
        if len(uncompacted_releases) >= self.LOADS_PER_COMPACTION:
            self.compact(uncompacted_releases[0].number)

    def _seed(self, write_tables: Callable[[TableWriter], object]) -> None:
        """Seed the tables with initial data. Runs at most once, and only before the first load."""
        releases = self.output.releases()
        if not releases:
            self._publish(_SEED, write_tables)
        elif releases[0].label != _SEED:
            raise ValueError(
                f"{self.output.root} has taken loads already and can no longer be seeded"
            )

    @scratch_scope()
    def _publish(
        self,
        label: str,
        write_tables: Callable[[TableWriter], object],
        **extra_tables: DataFrame,
    ) -> None:
        unwritten_tables = dict(self.TABLES)
        with self.output.publish(label) as release:

            def write(table: str, df: DataFrame) -> DataFrame:
                schema = StructType.fromDDL(unwritten_tables.pop(table).columns)
                conformed_df = df.selectExpr(*schema.names).to(schema)
                return release.write(
                    f"table={table}", conformed_df, by_month="obs_date" in schema.names
                )

            write_tables(write)
            release.write_all(**extra_tables)
            for table in list(unwritten_tables):
                write(table, self._rows(table, []))

    def _live_releases(self) -> list[Release]:
        live_releases = []
        for release in self.output.releases():
            if release.label.startswith(_COMPACTED_PREFIX):
                live_releases = [
                    prior
                    for prior in live_releases
                    if prior.number < int(release.label.removeprefix(_COMPACTED_PREFIX))
                ]
            live_releases.append(release)
        return live_releases

    def _rows(
        self,
        table: str,
        releases: list[Release],
        filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        schema_ddl, key_columns = self.TABLES[table]
        if not releases:
            return create_literal_dataframe(self.spark, [], schema_ddl)
        reader = self.spark.read.schema(
            f"{schema_ddl}, release string, {MONTH_COLUMN} int"
        ).option("basePath", self.output.root)
        df = filter_rows(
            reader.parquet(*[release.path(f"table={table}") for release in releases])
        )
        if key_columns and len(releases) > 1:
            # Each key has at most one version per load, so key skew is not a concern for this window.
            latest_first_window = Window.partitionBy(*key_columns).orderBy(
                F.expr("int(substring_index(release, '-', 1))").desc()
            )
            df = df.withColumn("age", F.rank().over(latest_first_window)).filter(
                "age = 1"
            )
        return df.drop("release", "table", MONTH_COLUMN, "age")
