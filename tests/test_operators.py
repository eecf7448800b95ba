"""Test the generic operators against brute force on data with skewed keys, ties and boundary values."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftline.functions.grid import cell_centre, cell_label, round_to_degree
from driftline.functions.times import utc_date
from driftline.operators import lookup
from driftline.operators.components import connected_components
from driftline.operators.latest import latest_per_key
from driftline.operators.matchup import match_nearest_in_time
from driftline.operators.nearest import find_nearest_site
from driftline.operators.quantiles import (
    TABLE_RANK_ERROR,
    approx_quantiles,
    exact_quantile,
    interpolated_percentiles,
)
from driftline.operators.ranking import top_n_per_group, with_rank
from driftline.operators.rolling import (
    with_daily_rolling_mean,
    with_instant_rolling_mean,
)
from driftline.operators.sampling import sample_with_limit, sample_by_key
from driftline.runtime import create_literal_dataframe
from tests.brute_force import round_half_up, haversine_km
from tests.support import assert_same_rows, index_by_key, collect_records, parse_utc

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def test_degree_grid_rounds_half_up_and_cell_grid_rounds_half_even(spark):
    values = [2.5, -2.5, 7.5, 3.5, 0.5, -0.06, 0.49999999999999994, -179.5, 1e17]
    df = create_literal_dataframe(spark, [(value,) for value in values], "x double")
    cells_df = df.select(
        round_to_degree("x").alias("a"), cell_centre("x", 5).alias("b")
    )
    actual_df = cells_df.select("*", cell_label("a", "b", 5))
    expected = [
        (round_half_up(value, 0) + 0.0, float(round(value / 5) * 5)) for value in values
    ]
    assert [tuple(row) for row in actual_df.collect()] == [
        (a, b, f"{a:.1f}_{b:.1f}") for a, b in expected
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        parse_utc("2023-03-08T23:59:59.999999"),
        parse_utc("2023-03-09T00:00:00"),
        parse_utc("1969-12-31T23:59:59"),
    ]
    actual_df = create_literal_dataframe(
        spark, [(ts,) for ts in timestamps], "at timestamp"
    ).select(utc_date("at"))
    assert [day for (day,) in actual_df.collect()] == [ts.date() for ts in timestamps]


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = create_literal_dataframe(
        spark,
        [(1, 5, 1, 2.0), (1, 5, 2, None), (1, 4, 3, 7.0)],
        "k int, at int, id int, v double",
    )
    assert [
        tuple(row) for row in latest_per_key(df, ["k"], ["at", "id"]).collect()
    ] == [(1, 5, 2, None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_salts_hot_keys_and_preserves_results(
    spark, many_ranges, monkeypatch, how
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    key_expr = "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 77 WHEN 2 THEN id % 50 ELSE 3 END AS k"
    df = spark.range(2400, numPartitions=8).selectExpr(key_expr)
    lookup_df = spark.range(40).selectExpr("id % 20 AS k", "id")
    joined_df = lookup.LookupTable.measured(lookup_df).join(df, ["k"], how)
    assert_same_rows(
        collect_records(joined_df), collect_records(df.join(lookup_df, "k", how))
    )
    hot_key = 77 if how == "left_anti" else 3
    rows_with_partition = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows_with_partition if row.k == hot_key}) > 2


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that groups span multiple range partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rank_matches_window_function_when_group_spans_partitions(spark, many_ranges):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, id % 40, 0) AS k", "hash(id) % 5 AS score"
    )
    expected_df = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY k ORDER BY score DESC, id) AS place",
        "count(*) OVER (PARTITION BY k) AS n",
    )
    assert_same_rows(
        collect_records(with_rank(df, ["k"], [F.desc("score"), "id"], "place", "n")),
        collect_records(expected_df),
    )


def test_top_n_per_group(spark):
    top_df = top_n_per_group(
        spark.range(1000).selectExpr("id", "id >= 998 AS k"), ["k"], ["id"], 3
    )
    assert sorted(row.id for row in top_df.collect()) == [0, 1, 2, 998, 999]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.integers(-5, 5).map(float), min_size=1, max_size=40),
    st.sampled_from([0.0, 0.25, 0.5, 0.75, 1.0]),
)
def test_exact_quantile_on_small_inputs(spark, values, probability):
    actual = exact_quantile(
        create_literal_dataframe(spark, [(value,) for value in values], "v double"),
        "v",
        probability,
    )
    assert actual == sorted(values)[max(math.ceil(probability * len(values)), 1) - 1]


def test_quantiles_are_exact_for_groups_far_larger_than_the_sketch(spark, many_ranges):
    group_expr = "CASE WHEN id < 150000 THEN 0 WHEN id < 200000 THEN 1 ELSE int(sqrt(id - 199996)) END AS k"
    df = spark.range(200_050, numPartitions=7).selectExpr(group_expr, "id")
    df = df.selectExpr("k", "if(k = 1 AND id % 2 = 0, 0, hash(id) / 7) AS v")
    pdf = df.toPandas()
    for probability in (0.0001, 0.75, 1.0):
        assert exact_quantile(df, "v", probability) == np.quantile(
            pdf.v, probability, method="inverted_cdf"
        )
    expected = [
        {"k": k, "p80": v.quantile(0.8), "median": v.median()}
        for k, v in pdf.groupby("k").v
    ]
    assert_same_rows(
        collect_records(
            interpolated_percentiles(df, ["k"], "v", {"p80": 0.8, "median": 0.5})
        ),
        expected,
    )


def test_approx_quantiles_stay_within_rank_error_on_sorted_skewed_partitions(spark):
    df = spark.range(90_000, numPartitions=2).union(
        spark.range(90_000, 100_000, numPartitions=300)
    )
    probabilities = [0.0, 0.3, 0.75, 0.95, 1.0]
    estimates = approx_quantiles(df.selectExpr("double(id) AS v"), "v", probabilities)
    assert [value / 100_000 for value in estimates] == pytest.approx(
        probabilities, abs=TABLE_RANK_ERROR
    )


def test_sample_by_key_is_deterministic_across_dataframes(spark):
    def sample_ids(df):
        return {row.id for row in sample_by_key(df, ["id"]).collect()}

    assert sample_ids(spark.range(2000)) == {
        key for key in sample_ids(spark.range(5000).repartition(3)) if key < 2000
    }


def test_sample_with_limit_caps_each_group_and_samples_uniformly(spark):
    df = spark.range(40_000).selectExpr(
        "id % 20000 AS id", "id % 20000 < 100 AS is_small"
    )
    sample_pdf = sample_with_limit(df, ["id"], 500, groups=["is_small"]).toPandas()
    large_group_ids = sample_pdf.id[~sample_pdf.is_small]
    assert (
        large_group_ids.is_unique
        and len(large_group_ids) == 500
        and abs(large_group_ids.mean() - 10_000) < 1_000
    )
    assert 0 < sample_pdf.is_small.sum() < 25


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.none() | st.integers(0, 70), st.floats(-9, 9)),
        max_size=60,
    )
)
def test_daily_rolling_mean(spark, generated_rows):
    rows = [
        *generated_rows,
        (2, 0, 1.0),
        (2, 30, 2.0),
        (2, 30, 2.0),
        (2, 31, 8.0),
        (2, None, 64.0),
    ]
    start = date(2023, 3, 5)
    dated_rows = [
        (i, k, None if day is None else start + timedelta(day), v)
        for i, (k, day, v) in enumerate(rows)
    ]
    df = create_literal_dataframe(
        spark, dated_rows, "id int, k int, day date, v double"
    )
    actual = index_by_key(
        collect_records(with_daily_rolling_mean(df, ["k"], "day", "v", 30, "mean")),
        "id",
    )
    for i, (k, day, _) in enumerate(rows):
        window = [
            v
            for j, d, v in rows
            if j == k and (d == day or (None not in (d, day) and 0 <= day - d <= 30))
        ]
        assert actual[i]["mean"] == pytest.approx(np.mean(window), abs=1e-9)


def test_instant_rolling_mean_bounds_are_inclusive_at_microsecond_precision(spark):
    rng = random.Random(3)
    start = parse_utc("1969-12-31T23:59:30")
    offsets_micros = [
        rng.randrange(0, 200) * 500_000 + rng.choice([0, 0, 1, -1]) for _ in range(400)
    ]
    rows = [
        (i, i % 7 // 5, offset, rng.choice([None, rng.random()]))
        for i, offset in enumerate(offsets_micros)
    ]
    rows.append((400, 9, 0, None))
    timestamped_rows = [
        (i, k, start + timedelta(microseconds=offset), v) for i, k, offset, v in rows
    ]
    df = create_literal_dataframe(
        spark, timestamped_rows, "id int, k int, at timestamp, v double"
    )
    actual = index_by_key(
        collect_records(
            with_instant_rolling_mean(df, ["k"], "at", "v", 20, "mean", slots=4)
        ),
        "id",
    )
    for i, k, offset, _ in rows:
        window = [
            v
            for _, j, t, v in rows
            if j == k and v is not None and 0 <= offset - t <= 20_000_000
        ]
        assert actual[i]["window_count"] == len(window)
        assert actual[i]["mean"] == (pytest.approx(np.mean(window)) if window else None)


def assert_nearest_sites(spark, points, sites, invalid_sites=()):
    def make_df(positions, id_col):
        rows = [(i, *position) for i, position in enumerate(positions)]
        return create_literal_dataframe(
            spark, rows, f"{id_col} int, latitude double, longitude double"
        )

    actual_df = find_nearest_site(
        make_df(points, "id"), ["id"], make_df([*invalid_sites, *sites], "s"), "s", "km"
    )
    distances = [haversine_km(*point, *np.array(sites).T) for point in points]
    nearest_indices = [int(np.argmax(km <= km.min() + 1e-6)) for km in distances]
    expected = [
        {"id": i, "s": len(invalid_sites) + s, "km": distances[i][s]}
        for i, s in enumerate(nearest_indices)
    ]
    assert_same_rows(collect_records(actual_df), expected, 1e-8)


def test_nearest_site_anywhere_on_the_globe(spark):
    rng = random.Random(5)
    ring = [(40 + 3 * math.sin(i / 20), 179 + 4 * math.cos(i / 20)) for i in range(126)]
    random_sites = [(rng.uniform(-90, 0), rng.uniform(0, 90)) for _ in range(60)]
    sites = [(0, 1), (0, -1), (0, 1), (89.9, 720), *ring, *random_sites]
    points = [(0, 0), (90, 0), (-90, 17), (40, 179), (40, -180), (-40, -1), *sites[:9]]
    points += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    assert_nearest_sites(
        spark,
        points,
        sites,
        [(91, 0), (None, 0), (0, math.nan), (math.nan, 0), (0, math.inf)],
    )


def test_nearest_site_handles_dense_clusters_and_near_ties(spark):
    rng = random.Random(6)
    cluster = [(rng.gauss(45, 0.001), rng.gauss(0, 0.001)) for _ in range(900)]
    # Later sites in the ring are closer to the pole, but by less than the 1 mm tie tolerance.
    ring = [(89 + lon * 1e-11, lon) for lon in range(360)]
    assert_nearest_sites(
        spark, cluster[:200] + [(90, 10 * i) for i in range(20)], cluster[190:] + ring
    )


def test_nearest_site_is_null_when_sites_are_empty(spark):
    points_df = create_literal_dataframe(
        spark, [(1, 0, 0)], "id int, latitude double, longitude double"
    )
    actual_df = find_nearest_site(
        points_df, ["id"], points_df.withColumnRenamed("id", "s").limit(0), "s", "km"
    )
    assert [tuple(row) for row in actual_df.collect()] == [(1, None, None)]


@pytest.mark.parametrize("crowded_events", [10_000, 20])
def test_match_nearest_in_time_handles_dense_clusters_antimeridian_and_pole(
    spark, crowded_events
):
    rng = random.Random(11)
    start = parse_utc("2023-05-01T00:00:00")

    def make_points(count, lat, lon, spread):
        return [
            (
                rng.randrange(0, 7200, 10),
                min(lat + rng.uniform(-spread, spread), 90),
                lon + rng.uniform(-spread, spread),
            )
            for _ in range(count)
        ]

    events = (
        make_points(600, 10, 20, 0.02)
        + make_points(30, 0, 180, 1)
        + make_points(20, 89.5, 0, 1)
        + [(0, -50, 0), (0, -60, 0)]
    )
    probes = (
        make_points(150, 10, 20, 1)
        + make_points(40, 0, -180, 1)
        + make_points(20, 89.5, 170, 1)
    )
    probes += [(1440, -50, 0), (1441, -60, 0)]
    # Add events that tie on time difference, some of them with identical coordinates.
    tied_events = make_points(200, 50, 50, 0.1) + make_points(100, 50, 50, 0)
    events += [
        (360 * (i % 2), lat, lon)
        for i, (_, lat, lon) in enumerate(rng.sample(tied_events, len(tied_events)))
    ]
    probes += [(180, lat, lon) for _, lat, lon in make_points(30, 50, 50, 1)]

    def make_df(points, id_col):
        rows = [
            (i, start + timedelta(minutes=minute), lat, lon)
            for i, (minute, lat, lon) in enumerate(points)
        ]
        return create_literal_dataframe(
            spark,
            rows,
            f"{id_col} int, at timestamp, latitude double, longitude double",
        )

    expected = []
    for p, (minute, *position) in enumerate(probes):
        candidates = [
            (abs(t - minute), e, t - minute, haversine_km(*position, *coords))
            for e, (t, *coords) in enumerate(events)
        ]
        if best := min(
            (c for c in candidates if c[0] <= 1440 and c[3] <= 100), default=None
        ):
            expected.append(
                {
                    "p": p,
                    "e": best[1],
                    "offset_micros": best[2] * 60_000_000,
                    "distance_km": best[3],
                }
            )
    limits = {"max_km": 100, "max_seconds": 86_400, "crowded_events": crowded_events}
    actual_df = match_nearest_in_time(
        make_df(probes, "p"), "p", "at", make_df(events, "e"), "e", "at", **limits
    )
    assert_same_rows(collect_records(actual_df), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_connected_components_on_chain_star_and_pair_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 20)
    chain = [(n, n + 1) for n in range(-20, 20)]
    star = [(100, n) for n in range(101, 200)]
    edges_df = create_literal_dataframe(
        spark,
        [*chain, *star, (300, 301), (301, 300), (400, 400), (500, None)],
        "src long, dst long",
    )
    members = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("id")))
        .collect()
    )
    assert sorted(ids for _, ids in members) == [
        list(range(-20, 21)),
        list(range(100, 200)),
        [300, 301],
    ]
    assert all(component in ids for component, ids in members)


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', 2000)",
        "sequence(1, 250)",
        "map(1, struct(array(repeat('x', 2000))))",
    ],
)
def test_lookup_table_with_few_large_rows_is_not_broadcast(spark, monkeypatch, value):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 100_000)
    df = spark.range(100).selectExpr("id", f"if(id > 0, {value}, NULL) AS value")
    assert 200_000 < lookup.LookupTable(df, 100).max_bytes < 220_000
    assert (
        not lookup.LookupTable(df, 100).fits_broadcast
        and lookup.LookupTable(df.limit(40), 40).fits_broadcast
    )
