"""Tests that streaming output matches batch output despite out-of-order rows and two restarts."""

import random
import shutil
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from driftline.errors import InputError
from driftline.models.features import with_features
from driftline.network.cells import grid_cells
from driftline.schemas import MEASURES, TABLES
from driftline.sources.tables import stream_table
from driftline.streaming.fusion import FusedObservationsStore, union_feeds
from driftline.streaming.readings import HotspotAlertsStore, LandedReadingsStore
from driftline.streaming.rolling import RollingCurrentStore
from driftline.streaming.runner import process_available
from driftline.streaming.zones import LiveZonesStore
from tests.support import (
    NAN,
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    index_by_key,
    collect_records,
    parse_utc,
)


def generate_readings(seed, count=150):
    """Generate shuffled readings for three cells over four months, with duplicates, null dates and null/NaN values."""
    rng = random.Random(seed)
    rows = [
        {
            "reading_id": i,
            "station_id": 1,
            "obs_date": (
                None
                if i % 25 == 0
                else date(2023, 1, 1) + timedelta(rng.randrange(120))
            ),
            "latitude": rng.choice([0.4, 10.5, 10.5, -3.0, NAN]),
            "longitude": -0.2,
            "microplastic_concentration": rng.uniform(0, 50),
            "received_at": parse_utc("2023-06-01")
            + timedelta(hours=rng.randrange(999)),
        }
        | {name: rng.choice([None, NAN, *[rng.random()] * 8]) for name in MEASURES}
        for i in range(count)
    ]
    return rng.sample(rows + rows[::3], count + len(rows[::3]))


READINGS = generate_readings(1)


def run_stream_with_restarts(spark, input_dir, table, rows, store):
    """Stream the rows in two micro-batches, failing and restarting after the first is stored and during the second."""
    input_dir.mkdir()
    for i in range(2):
        pq.write_table(make_arrow_table(table, rows[i::2]), input_dir / f"{i}.parquet")
    stream_df = stream_table(spark, str(input_dir), TABLES[table], files_per_batch=1)
    for method_name in ("apply", "merge"):

        def call_then_fail(*args, original_method=getattr(store, method_name)):
            original_method(*args)
            raise OSError("stopped for the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the"
        ):
            patch.setattr(store, method_name, call_then_fail)
            process_available(stream_df, store)
    process_available(stream_df, store)
    assert [release.label for release in store.output.releases()][-2:] == [
        "batch0",
        "batch1",
    ]


def test_lost_checkpoint_raises_instead_of_skipping_new_rows(spark, tmp_path):
    pq.write_table(
        make_arrow_table("sensor_readings", READINGS[:5]), tmp_path / "in.parquet"
    )
    stream_df = stream_table(spark, f"{tmp_path}/in.parquet", TABLES["sensor_readings"])
    process_available(stream_df, LandedReadingsStore(spark, f"{tmp_path}/store"))
    shutil.copytree(
        tmp_path / "store",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_progress"),
    )
    with pytest.raises(InputError, match="lost or reset"):
        process_available(stream_df, LandedReadingsStore(spark, f"{tmp_path}/restored"))


def test_readings_are_ingested_exactly_once(spark, tmp_path):
    store = LandedReadingsStore(spark, f"{tmp_path}/store")
    run_stream_with_restarts(spark, tmp_path / "in", "sensor_readings", READINGS, store)
    landed_by_id = index_by_key(collect_records(store.read("readings")), "reading_id")
    assert len(landed_by_id) == 150
    for reading in READINGS:
        delay_days = (
            reading["obs_date"]
            and (reading["received_at"].date() - reading["obs_date"]).days
        )
        expected = {
            name: None if value is NAN else value for name, value in reading.items()
        }
        assert landed_by_id[reading["reading_id"]] == expected | {
            "delay_days": delay_days
        }


def test_zones_count_duplicate_rows_but_not_replayed_batches(spark, tmp_path):
    points = [
        reading | {"cluster_label": i % 7 % 3, "hotspot": i % 2}
        for i, reading in enumerate(READINGS)
    ]
    store = LiveZonesStore(spark, f"{tmp_path}/store")
    run_stream_with_restarts(spark, tmp_path / "in", "scored_points", points, store)
    assert_same_rows(
        collect_records(grid_cells(make_dataframe(spark, "scored_points", points))),
        collect_records(store.read("zones")),
    )


def compute_rolling_means(spark, readings):
    features_df = with_features(
        make_dataframe(spark, "sensor_readings", readings)
    ).filter("obs_date IS NOT NULL")
    return collect_records(
        features_df.groupBy("grid_lat", "obs_date", "rolling_30d_current").agg(
            F.expr("count(*) AS day_count")
        )
    )


def test_late_readings_update_rolling_current(spark, tmp_path):
    store = RollingCurrentStore(spark, f"{tmp_path}/store")
    run_stream_with_restarts(spark, tmp_path / "in", "sensor_readings", READINGS, store)
    assert_same_rows(
        compute_rolling_means(spark, READINGS), collect_records(store.cell_days())
    )


def test_late_reading_updates_only_windows_containing_it(spark, tmp_path):
    def make_readings(*day_offsets):
        dates = [date(2023, 3, 1) + timedelta(offset) for offset in day_offsets]
        return [
            {"obs_date": obs_date, "ocean_current_velocity": float(obs_date.day)}
            for obs_date in dates
        ]

    store = RollingCurrentStore(spark, str(tmp_path))
    store.apply(
        "stored",
        make_dataframe(
            spark, "sensor_readings", make_readings(-70, -31, -30, -1, 1, 30, 31, 70)
        ),
    )
    for _ in range(2):
        store.apply("late", make_dataframe(spark, "sensor_readings", make_readings(0)))
    revisions_df = store.revisions("late").select(
        "obs_date", "merge_action", "old_window_count", "window_count"
    )
    assert sorted(map(tuple, revisions_df.collect())) == [
        (date(2023, 3, 1), "inserted", None, 3),
        (date(2023, 3, 2), "updated", 2, 3),
        (date(2023, 3, 31), "updated", 2, 3),
    ]
    assert_same_rows(
        compute_rolling_means(
            spark, make_readings(-70, -31, -30, -1, 0, 1, 30, 31, 70)
        ),
        collect_records(store.cell_days()),
    )


def test_alerts_deduplicate_readings(spark, tmp_path):
    readings_df = make_dataframe(spark, "sensor_readings", READINGS)
    store = HotspotAlertsStore(spark, f"{tmp_path}/store")
    store.fix_threshold(readings_df)
    store.fix_threshold(readings_df.limit(0))
    run_stream_with_restarts(spark, tmp_path / "in", "sensor_readings", READINGS, store)
    valid_df = readings_df.dropna(subset=["obs_date", "latitude"])
    hotspots_df = valid_df.filter(
        F.col("microplastic_concentration") > store.threshold()
    )
    expected_df = hotspots_df.groupBy(
        F.round("latitude").alias("grid_lat"), "obs_date"
    ).agg(
        F.count_distinct("reading_id").alias("hotspot_readings"),
        F.max("microplastic_concentration").alias("peak_concentration"),
        F.min("received_at").alias("first_received_at"),
    )
    assert_same_rows(
        collect_records(expected_df), collect_records(store.read("alerts"))
    )


def test_corrections_and_reissued_tiles_update_fused_rows(spark, tmp_path):
    def make_report(report_id, latitude):
        timestamps = {
            "observed_at": parse_utc("2023-01-31T23:00"),
            "received_at": parse_utc("2023-02-01"),
        }
        return timestamps | {
            "report_id": report_id,
            "buoy_id": 1,
            "latitude": latitude,
            "longitude": 358.25,
        }

    def make_tile(tile_id, south_lat, heights):
        base_tile = {
            "obs_date": date(2023, 1, 31),
            "south_lat": south_lat,
            "west_lon": 358,
        }
        return base_tile | {
            "tile_id": tile_id,
            "produced_at": parse_utc("2023-02-01"),
            "wave_height": heights,
        }

    packed_heights = list(range(64))
    steps = {
        "report_first": ([make_report(2, 0.25)], [], (2, None, None)),
        "tile_follows": ([], [make_tile(1, 0, packed_heights)], (2, 1, 0.009)),
        "stale_report": ([make_report(1, 0.0)], [], (2, 1, 0.009)),
        "moved_into_overlap": (
            [make_report(3, 1.0)],
            [make_tile(2, 1, packed_heights)],
            (3, 2, 0.001),
        ),
        "overlap_withdrawn": ([], [make_tile(3, 1, None)], (3, 1, 0.033)),
    }
    store = FusedObservationsStore(spark, str(tmp_path))
    for label, (reports, tiles, expected) in steps.items():
        store.apply(
            label,
            union_feeds(
                make_dataframe(spark, "buoy_reports", reports),
                make_dataframe(spark, "satellite_tiles", tiles),
            ),
        )
        assert [
            (row.report_id, row.tile_id, row.wave_height)
            for row in store.fused().collect()
        ] == [expected], label
