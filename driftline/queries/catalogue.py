"""Registry of the predefined queries, keyed by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from driftline.queries import (
    dashboards,
    fine_grids,
    ingest,
    live,
    models,
    readings,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> list[Query]:
    """Return the public functions defined in a query module."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return [
        query
        for name, query in functions
        if query.__module__ == module.__name__ and not name.startswith("_")
    ]


QUERIES = {
    query.__name__: query
    for module in (ingest, readings, models, zones, fine_grids, dashboards, live)
    for query in discover_queries(module)
}
