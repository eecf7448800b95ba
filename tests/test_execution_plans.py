"""Tests for physical plan properties that determine whether the jobs scale."""

import re
from datetime import date
from pathlib import Path

import pytest

from driftline.models.features import training_features
from driftline.operators.ranking import with_rank
from driftline.queries import fine_grids, ingest, models, readings, zones
from driftline.runtime import (
    run_concurrently,
    estimate_num_partitions,
    scratch_scope,
    get_shared_dir,
    stage_to_parquet,
    get_parallelism,
)
from driftline.streaming.rolling import RollingCurrentStore
from tests.support import capture_executed_plans, make_dataframe


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_zone_aggregates_use_column_pruning_predicate_pushdown_and_partial_aggregation(
    spark, data_dir, plan_of
):
    plan = plan_of(zones.zone_aggregates(spark, data_dir))
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])
    assert columns == [
        "latitude",
        "longitude",
        "microplastic_concentration",
        "cluster_label",
        "hotspot",
    ]
    assert (
        "GreaterThanOrEqual(microplastic_concentration,0.0)" in plan
        and "partial_sum" in plan
    )


def test_buoy_current_query_prunes_unused_columns(spark, data_dir, plan_of):
    assert "salinity" not in plan_of(readings.current_speed_direction(spark, data_dir))


def test_rolling_window_uses_daily_aggregates_without_shuffling_readings(
    spark, data_dir
):
    means_plan, features_plan = capture_executed_plans(
        spark, lambda: readings.reading_features(spark, data_dir)
    )
    assert (
        means_plan.index("Window")
        < means_plan.rindex("Exchange")
        < means_plan.index("partial_sum")
        and "reading_id" not in means_plan
    )
    assert "hashpartitioning" not in features_plan and "Window" not in features_plan


@pytest.mark.parametrize(
    "query",
    [
        fine_grids.cell_proximity_pairs,
        ingest.trawl_buoy_matchup,
        ingest.nearest_river_mouth,
        models.cluster_silhouette,
    ],
)
def test_distance_queries_use_only_equi_joins_in_the_jvm(spark, data_dir, query):
    for plan in capture_executed_plans(spark, lambda: query(spark, data_dir)):
        assert not re.search("NestedLoop|Cartesian|Python|Arrow|SinglePartition", plan)


def test_rank_window_is_partitioned_by_group_and_range(spark, plan_of):
    plan = plan_of(
        with_rank(
            spark.range(100).selectExpr("id", "0 AS k"), ["k"], ["id"], "place", "n"
        )
    )
    assert re.search(r"windowspecdefinition\(k#\d+, range_no#\d+, id#", plan)


def test_incremental_load_prunes_by_date_and_filters_before_shuffle(
    spark, tmp_path, plan_of
):
    store = RollingCurrentStore(spark, str(tmp_path))
    for month in (1, 6):
        store.apply(
            f"month{month}",
            make_dataframe(
                spark, "sensor_readings", [{"obs_date": date(2023, month, 15)}]
            ),
        )
    plan = plan_of(
        store.read_matching(
            "cell_days",
            store.changes("cell_days", "month6"),
            ["grid_lat", "grid_lon"],
            30,
        )
    )
    assert sorted(
        re.findall(r"2023\d\d", re.search(r"PartitionFilters: .* IN (.*)", plan)[1])
    ) == [
        "202305",
        "202306",
        "202307",
    ]
    pushed_dates = sorted(
        re.findall(
            r"2023-\d\d-\d\d",
            re.search(r"PushedFilters: .*In\(obs_date, (.*)", plan)[1],
        )
    )
    assert (pushed_dates[0], pushed_dates[-1]) == ("2023-05-16", "2023-07-15")
    assert plan.index("+- Exchange") < plan.index("BroadcastHashJoin LeftSemi")


def test_scratch_data_uses_configured_shared_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir", "driftline-") in get_shared_dir(spark)


def test_scratch_scope_deletes_only_its_own_staged_tables(spark):
    unscoped_df = stage_to_parquet(spark.range(3))
    with scratch_scope():
        scoped_dfs = [
            stage_to_parquet(spark.range(3)),
            *run_concurrently(spark, lambda: stage_to_parquet(spark.range(3))),
        ]
        staging_dirs = [
            Path(df.inputFiles()[0].removeprefix("file://")).parent for df in scoped_dfs
        ]
        assert all(staging_dir.exists() for staging_dir in staging_dirs)
    assert unscoped_df.count() == 3 and not any(
        staging_dir.exists() for staging_dir in staging_dirs
    )


def test_partition_count_scales_with_row_count(spark):
    assert [
        estimate_num_partitions(spark, row_count, 1000) for row_count in (0, 10**9)
    ] == [get_parallelism(spark), 10**6]


def test_training_features_limit_rows_per_task_without_affecting_other_scans(
    spark, monkeypatch
):
    monkeypatch.setattr("driftline.models.features.FIT_ROWS_PER_TASK", 20)
    row_count = 100 * get_parallelism(spark)
    features_df = training_features(
        make_dataframe(
            spark, "sensor_readings", [{"reading_id": i} for i in range(row_count)]
        )
    )
    partitions = features_df.select("reading_id").rdd.glom().collect()
    assert sorted(
        row.reading_id for partition in partitions for row in partition
    ) == list(range(row_count))
    assert max(map(len, partitions)) <= 25
    assert (
        features_df.sparkSession is spark
        and spark.conf.get("spark.sql.files.minPartitionNum") is None
    )
