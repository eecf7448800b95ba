"""Spark session setup, shared scratch storage and lineage truncation that tolerates executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftline.sources.files import resolve_hadoop_path

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative algorithms repeat the same small stages, so reuse their generated code and keep memory usage low.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.buffer.pageSize": "4m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Several small files per task can be distributed more evenly than one large file.
_FILES_PER_TASK = 4

# Scratch tables written within the innermost active scratch_scope.
_scoped_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("scoped_tables")


def session_builder(app_name: str = "driftline") -> SparkSession.Builder:
    """Return a session builder with the default tuning settings, which do not affect job results."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="driftline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage. Intended for aggregates and iteration state."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Materialise ``df`` as scratch Parquet. Intended for large tables that benefit from column pruning.

    Spark sizes scan tasks by compressed bytes. Set ``rows_per_task`` for an approximate row limit per task.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "staged")
    write_options = (
        {"maxRecordsPerFile": math.ceil(rows_per_task / _FILES_PER_TASK)}
        if rows_per_task
        else {}
    )
    df.write.options(**write_options).parquet(path)
    _scoped_tables.get([]).append((spark, path))
    staged_df = spark.read.schema(df.schema).parquet(path)
    if rows_per_task and (
        num_partitions := estimate_num_partitions(
            spark, staged_df.count(), rows_per_task
        )
    ) > get_parallelism(spark):
        return _read_with_partition_count(spark, path, df.schema, num_partitions)
    return staged_df


def _read_with_partition_count(
    spark: SparkSession, path: str, schema: StructType, num_partitions: int
) -> DataFrame:
    """Read Parquet in a separate session so the session-level minimum partition count does not affect other scans."""
    scan_session = spark.newSession()
    view_name = f"scan_{uuid.uuid4().hex}"
    scan_session.conf.set("spark.sql.files.minPartitionNum", num_partitions)
    scan_session.read.schema(schema).parquet(path).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def briefly_staged(df: DataFrame) -> Iterator[DataFrame]:
    """Stage ``df`` like ``stage_to_parquet``, but delete the table on exit. Intended for chains of large steps."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "staged")
    try:
        # Spark frees the shuffle files of finished steps only once their plans have been garbage collected.
        spark._jvm.System.gc()
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that ``stage_to_parquet`` wrote within the block or decorated function."""
    tables: list[tuple[SparkSession, str]] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for spark, path in tables:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def estimate_num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return a partition count that uses all cores and limits task size, even when few executors are active."""
    return max(get_parallelism(spark), math.ceil(row_count / rows_per_task))


def repartition_small_scan(
    df: DataFrame, rows_per_task: int | None = None
) -> DataFrame:
    """Repartition a small scan evenly across cores before expensive processing. Large scans are not shuffled.

    Spark may read gigabytes with just one split per core, so a low split count does not imply a small scan. If
    ``rows_per_task`` is set, the rows are counted and each shuffled partition is limited to roughly that many.
    """
    spark = df.sparkSession
    num_splits = df.rdd.getNumPartitions()
    parallelism = get_parallelism(spark)
    if num_splits > 2 * parallelism:
        return df
    num_partitions = (
        estimate_num_partitions(spark, df.count(), rows_per_task)
        if rows_per_task
        else parallelism
    )
    return (
        df
        if num_partitions > parallelism and num_splits >= parallelism
        else df.repartition(num_partitions)
    )


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Submit the Spark jobs of independent steps concurrently and return the results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model metrics, without requiring a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
