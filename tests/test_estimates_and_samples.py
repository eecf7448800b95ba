"""Tests for the error bounds of approximate and sampling queries, and for the CSV round trip."""

import json
import math
from collections import defaultdict

import pytest

from driftline.queries import ingest, readings
from driftline.schemas import CONCENTRATION
from tests.support import assert_same_rows, index_by_key


def assert_within_rank_error(estimate, values, quantile):
    sorted_values = sorted(values)
    min_rank = math.floor((quantile - 0.01) * len(values))
    max_rank = math.ceil((quantile + 0.01) * len(values))
    assert estimate in sorted_values[max(min_rank, 1) - 1 : max_rank]


def replace_nan_with_none(rows):
    return [
        {name: None if value != value else value for name, value in row.items()}
        for row in rows
    ]


def test_approx_hotspot_threshold_is_within_rank_error(run, sql):
    (row,) = run(readings.hotspot_threshold_approx)
    values = [reading[CONCENTRATION] for reading in sql("FROM $filled_readings")]
    assert_within_rank_error(row["hotspot_threshold"], values, 0.75)
    assert row["row_count"] == len(values)
    assert row["hotspot_count"] == sum(
        value > row["hotspot_threshold"] for value in values
    )


def test_approx_zone_quantiles_are_within_rank_error(run, sql):
    expected = sql(
        """
        SELECT round_even(latitude / 5, 0) * 5 + 0 AS lat, round_even(longitude / 5, 0) * 5 + 0 AS lon,
               list(microplastic_concentration) AS found
        FROM sensor_readings WHERE isfinite(latitude + longitude + microplastic_concentration) GROUP BY ALL"""
    )
    zones = index_by_key(run(readings.zone_quantiles_approx), "lat", "lon")
    assert len(zones) == len(expected)
    for zone in expected:
        row = zones[zone["lat"], zone["lon"]]
        assert row["reading_count"] == len(zone["found"])
        assert_within_rank_error(row["median_concentration"], zone["found"], 0.5)
        assert_within_rank_error(row["local_threshold"], zone["found"], 0.75)


def test_approx_monthly_coverage_is_within_relative_error(run, sql):
    expected = sql(
        """
        SELECT date_trunc('month', obs_date)::DATE AS month,
               count(*) AS readings, count(DISTINCT station_id) AS stations,
               list((round_even(latitude * 4, 0), round_even(longitude * 4, 0))) AS cells
        FROM sensor_readings WHERE obs_date IS NOT NULL AND isfinite(latitude + longitude) GROUP BY ALL"""
    )
    months = index_by_key(run(readings.monthly_coverage_approx), "month_start")
    cumulative_cells = set()
    assert len(months) == len(expected)
    for month in sorted(expected, key=lambda month: month["month"]):
        row = months[month["month"]]
        cumulative_cells.update(month["cells"])
        assert row["reading_count"] == month["readings"]
        estimates = (
            row["station_count"],
            row["cell_count"],
            row["cumulative_cell_count"],
        )
        assert estimates == pytest.approx(
            (month["stations"], len(set(month["cells"])), len(cumulative_cells)),
            rel=0.03,
        )


def test_sample_contains_about_ten_percent_of_each_large_group(run, sql):
    sample = index_by_key(run(readings.readings_sample), "reading_id")
    distinct_rows = replace_nan_with_none(sql("SELECT DISTINCT * FROM sensor_readings"))
    assert_same_rows(
        list(sample.values()),
        [row for row in distinct_rows if row["reading_id"] in sample],
    )
    sampled_flags_by_group = defaultdict(list)
    for row in distinct_rows:
        for group in (
            "all",
            str(row["obs_date"])[:7],
            row["station_id"],
            ("ids", row["reading_id"] // 1000),
        ):
            sampled_flags_by_group[group].append(row["reading_id"] in sample)
    large_groups = [
        flags for flags in sampled_flags_by_group.values() if len(flags) >= 500
    ]
    assert all(
        abs(sum(flags) - len(flags) / 10) <= 1.5 * len(flags) ** 0.5
        for flags in large_groups
    )


def test_csv_export_round_trips_exactly(run, sql):
    assert_same_rows(
        run(ingest.readings_csv_export),
        replace_nan_with_none(sql("FROM sensor_readings")),
        tolerance=0,
    )
