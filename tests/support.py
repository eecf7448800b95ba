"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import os
import tomllib
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from driftline.schemas import TABLES

NAN, INF = math.nan, math.inf

QUERY_RESULTS = tomllib.loads(
    Path(__file__).with_name("query_results.toml").read_text()
)


def get_dataset_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the data sets sf0.001, sf0.01 and sf0.1.",
            4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _checked_rows(query, spark, data_dir):
    """Collect a query's rows, validating its schema and unique key where declared."""
    result_df = query(spark, data_dir)
    result_spec = QUERY_RESULTS.get(query.__name__, {})
    rows = collect_records(result_df)
    if result_spec:
        assert result_df.dtypes == [
            tuple(column.split()) for column in result_spec["columns"].split(",")
        ]
    if "key" in result_spec:
        index_by_key(rows, *result_spec["key"])
    return rows


class QueryRunner:
    """Run queries against a data directory and cache their rows.

    Small jobs leave cores idle, so several queries can be submitted in advance to run concurrently.
    """

    def __init__(self, spark, data_dir):
        self._pool = ThreadPoolExecutor(4)
        self._submit = cache(
            lambda query: self._pool.submit(_checked_rows, query, spark, data_dir)
        )

    def start(self, *queries):
        for query in queries:
            self._submit(query)

    def __call__(self, query):
        return self._submit(query).result()

    def close(self):
        self._pool.shutdown(cancel_futures=True)


@contextmanager
def settings_of(spark, overrides):
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def after_each_stored_step(spark, callback):
    """Call ``callback`` with each DataFrame right after it is checkpointed or written to Parquet."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_with_callback(df):
        checkpointed_df = original_checkpoint(df)
        callback(df)
        return checkpointed_df

    def write_with_callback(writer, *args, **kwargs):
        original_parquet(writer, *args, **kwargs)
        callback(writer._df)

    with patch.object(dataframe_cls, "checkpoint", checkpoint_with_callback):
        with patch.object(DataFrameWriter, "parquet", write_with_callback):
            yield


def capture_executed_plans(spark, query):
    """Return the physical plans of a query's materialized intermediates and its final result."""
    dfs = []
    with after_each_stored_step(spark, dfs.append):
        dfs.append(query())
    plans = (df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    return [plan.rpartition("== Initial Plan ==")[2] for plan in plans]


def simulate_executor_loss(spark):
    """Simulate executor loss by dropping all shuffle outputs and cached blocks after each materialization."""

    def drop_executor_state(_):
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keys():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    return after_each_stored_step(spark, drop_executor_state)


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_data_dir(data_dir, **tables):
    """Write the given tables to a data directory as Parquet; all other tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_records(df):
    return df.toArrow().to_pylist()


def select_fields(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


def index_by_key(rows, *key_columns):
    """Index rows by the key columns, asserting that the key is unique."""
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[column] for column in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def to_matrix(rows, *columns):
    return np.array([[row[column] for column in columns] for row in rows], float)


def column_to_array(rows, column):
    return np.array([row[column] for row in rows])


def _sort_key(row):
    values = (
        round(value, 6) + 0.0 if isinstance(value, float) else value for value in row
    )
    return [(value is None, 0 if value is None else value) for value in values]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both results are non-empty and equal, ignoring row order; doubles may differ by ``tolerance``.

    Extra columns in ``expected`` are ignored. ``QueryRunner`` checks for missing columns whenever it runs a query.
    """
    assert len(actual) == len(expected) > 0
    columns = list(actual[0])
    sorted_results = (
        sorted(([row[column] for column in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        mismatched_columns = [
            column
            for column, a, b in zip(columns, actual_row, expected_row, strict=True)
            if not _is_close(a, b, tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: {actual_row} != {expected_row}"
