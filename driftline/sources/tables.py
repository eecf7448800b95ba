"""Batch and streaming readers for Parquet tables, always with a declared schema."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftline.errors import MissingInputError, SchemaMismatchError
from driftline.runtime import repartition_small_scan
from driftline.schemas import TABLES

# These tables compress well and are slow to parse, so file size is a poor estimate of processing cost.
_RAW_TABLES = (
    "reading_lines",
    "buoy_archive",
    "trawl_samples",
    "export_documents",
    "satellite_granules",
)


@contextmanager
def required_input(path: str) -> Iterator[None]:
    """Convert Spark errors for a missing or empty path into ``MissingInputError``."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"Input not found: {path}") from None
        raise


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from ``data_dir`` using its schema in ``TABLES``."""
    path = table_path(data_dir, name)
    with required_input(path):
        return _repartition_if_raw(spark.read.schema(TABLES[name]).parquet(path), name)


def read_known_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table from ``path`` and validate it against its schema in ``TABLES``."""
    return _repartition_if_raw(
        read_table(spark, path, TABLES[name]).select(TABLES[name].names), name
    )


def _repartition_if_raw(df: DataFrame, name: str) -> DataFrame:
    return repartition_small_scan(df) if name in _RAW_TABLES else df


def read_table(
    spark: SparkSession, path: str, required_schema: StructType
) -> DataFrame:
    """Read a table from ``path`` and validate that it has the required columns and types."""
    with required_input(path):
        df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in required_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"Input {path} does not fit: {'; '.join(mismatches)}")
    return df


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving at ``path`` as a stream."""
    with required_input(path):
        spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only if the path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path``, ``length`` and ``modificationTime`` for all files under ``path``; ``content`` is loaded only if used."""
    with required_input(path):
        return (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
        )


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files under ``path`` without reading their contents."""
    digest = (
        read_binary_files(spark, path)
        .agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        .first()[0]
        or 0
    )
    return f"{digest % 2**64:016x}"
