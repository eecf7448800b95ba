"""Atomic publishing of job output on any Hadoop-compatible file system.

Each run writes to its own directory and then commits by creating an empty marker file::

    <root>/release=000002-run-5f3a9c1e/<table>/part-...
    <root>/_published/0/000002-run-5f3a9c1e

Readers discover releases through the markers, so a rerun replaces all of a job's outputs atomically and partial
output is never visible. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from driftline.errors import ConcurrentWriteError, MissingInputError
from driftline.functions.times import year_month
from driftline.runtime import run_concurrently
from driftline.sources import files

MONTH_COLUMN = "obs_month"

_SCHEMA_FILE = "_schema.json"

# Markers fill numbered directories in order. A full directory is immutable, so a long-running stream lists it only once.
_MARKERS_PER_FOLDER = 1000


@dataclass(frozen=True)
class Release:
    """The output of one run. ``name`` combines a sequence number, a label and a token unique to the attempt."""

    spark: SparkSession
    root: str
    name: str

    @property
    def number(self) -> int:
        return int(self.name.partition("-")[0])

    @property
    def label(self) -> str:
        return self.name.partition("-")[2].rpartition("-")[0]

    def path(self, artifact: str) -> str:
        """Return the path of a table, document or model in this release."""
        return f"{self.root}/release={self.name}/{artifact}"

    def has(self, artifact: str) -> bool:
        return artifact in files.names_in(self.spark, self.path(""))

    def read(self, table: str) -> DataFrame:
        """Read a table. Tables partitioned by month include ``obs_month`` for partition pruning."""
        schema = json.loads(
            files.read_text(self.spark, self.path(f"{table}/{_SCHEMA_FILE}"))
        )
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(
            self.path(table)
        )

    def write(self, table: str, df: DataFrame, *, by_month: bool = False) -> DataFrame:
        """Write a table, optionally partitioned by the month of ``obs_date``, and read it back."""
        if by_month:
            # Rebalance so that small months produce few files and large months are split across tasks. Sorting
            # lets queries that filter by day skip most of each file.
            rebalanced_df = df.withColumn(MONTH_COLUMN, year_month("obs_date")).hint(
                "rebalance", MONTH_COLUMN
            )
            rebalanced_df.sortWithinPartitions(
                MONTH_COLUMN, "obs_date"
            ).write.partitionBy(MONTH_COLUMN).parquet(self.path(table))
        else:
            df.write.parquet(self.path(table))
        # Save the schema with the data so that an empty partitioned table is still readable.
        files.create(self.spark, self.path(f"{table}/{_SCHEMA_FILE}"), df.schema.json())
        return self.read(table).drop(MONTH_COLUMN)

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several tables concurrently and read each one back."""
        return run_concurrently(
            self.spark, *[partial(self.write, name, df) for name, df in tables.items()]
        )


class Output:
    """Manages the releases under a root path. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._in_full_folders: list[Release] = []

    def _marker_folder(self, release_index: int) -> str:
        return f"{self.root}/_published/{release_index // _MARKERS_PER_FOLDER}"

    def releases(self) -> list[Release]:
        """List the published releases, oldest first."""
        published = self._in_full_folders
        while True:
            marker_names = files.names_in(
                self.spark, self._marker_folder(len(published))
            )
            published = published + sorted(
                (Release(self.spark, self.root, name) for name in marker_names),
                key=attrgetter("number"),
            )
            if len(marker_names) < _MARKERS_PER_FOLDER:
                return published
            self._in_full_folders = published

    def current(self) -> Release:
        """Return the latest published release."""
        releases = self.releases()
        if not releases:
            raise MissingInputError(f"Nothing has been published at {self.root}")
        return releases[-1]

    def find(self, label: str) -> Release | None:
        """Return the latest published release with this label, if any."""
        return next(
            (
                release
                for release in reversed(self.releases())
                if release.label == label
            ),
            None,
        )

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[Release]:
        """Yield a new release and commit it only if the ``with`` block exits without an error."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        previous_releases = self.releases()
        number = previous_releases[-1].number + 1 if previous_releases else 1
        release = Release(
            self.spark, self.root, f"{number:06d}-{label}-{uuid.uuid4().hex[:8]}"
        )
        yield release
        if self.releases() != previous_releases:
            raise ConcurrentWriteError(
                f"Another job published to {self.root} during this run"
            )
        files.create(
            self.spark, f"{self._marker_folder(len(previous_releases))}/{release.name}"
        )


def find_published_release(
    spark: SparkSession, location: str, artifact: str, stage: str
) -> Release | None:
    """Return the current release containing ``artifact``, checking ``location`` and then its ``stage`` subdirectory."""
    for root in (location, f"{location}/{stage}"):
        releases = Output(spark, root).releases()
        if releases and releases[-1].has(artifact):
            return releases[-1]
    return None
