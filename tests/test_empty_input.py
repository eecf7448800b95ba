"""Tests for all queries on empty input tables."""

from contextlib import closing

import pytest

from driftline.queries.catalogue import QUERIES
from tests.support import QUERY_RESULTS, QueryRunner, write_data_dir


@pytest.fixture(scope="module")
def run_on_nothing(spark, tmp_path_factory):
    with closing(
        QueryRunner(spark, write_data_dir(tmp_path_factory.mktemp("empty")))
    ) as runner:
        runner.start(*QUERIES.values())
        yield runner


def test_every_query_declares_result_schema():
    assert QUERY_RESULTS.keys() == QUERIES.keys()
