"""Shared fixtures: the Spark session, the sample dataset, and Spark and DuckDB query runners."""

from __future__ import annotations

from contextlib import closing
from functools import cache

import duckdb
import pytest

from driftline.queries.specification import expand_with_ctes
from driftline.runtime import session_builder
from driftline.schemas import TABLES
from tests.support import QueryRunner, get_dataset_path


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that queries are checked on",
    )


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC, with daylight saving, to expose results that depend on the session time zone.
    session = (
        session_builder("driftline tests")
        .master("local[*]")
        .config("spark.driver.memory", "8g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return get_dataset_path(request.config.getoption("--data-set", "sf0.01"))


@pytest.fixture(scope="session")
def run(spark, data_dir):
    """Yield a runner that returns a query's rows on the sample data. Results are cached for the test session."""
    with closing(QueryRunner(spark, data_dir)) as runner:
        yield runner


@pytest.fixture(scope="session")
def sql(data_dir):
    """Return a function that runs DuckDB SQL on the sample data. ``$name`` refers to a SQL specification's result."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")

    @cache
    def fetch_rows(statement):
        result = connection.execute(expand_with_ctes(statement))
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]

    return fetch_rows
