"""Test that query results are unaffected by executor loss."""

import pytest

from driftline.queries import fine_grids, readings, zones
from tests.support import assert_same_rows, simulate_executor_loss, collect_records


@pytest.mark.parametrize(
    "query",
    [
        zones.zone_spread_risk,
        fine_grids.fine_components,
        readings.seasonal_zone_profile,
    ],
)
def test_executor_loss_after_each_materialisation_preserves_results(
    spark, data_dir, run, query
):
    expected = run(query)
    with simulate_executor_loss(spark):
        assert_same_rows(collect_records(query(spark, data_dir)), expected)
