"""Test every query that can be expressed in plain SQL against its SQL specification."""

import pytest

from driftline.queries.catalogue import QUERIES
from driftline.queries.specification import list_specification_names
from tests.support import assert_same_rows

QUERIES_WITH_SPECS = [name for name in list_specification_names() if name in QUERIES]


@pytest.fixture(scope="module", autouse=True)
def start_queries(run):
    run.start(*[QUERIES[name] for name in QUERIES_WITH_SPECS])


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_query_matches_sql_specification(run, sql, name):
    actual = run(QUERIES[name])
    expected = sql(f"FROM ${name}")
    assert list(actual[0]) == list(expected[0])
    assert_same_rows(actual, expected)
