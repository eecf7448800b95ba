"""Tests for atomic publishing and incremental loads: order independence, idempotency and failure recovery.

The malformed lines and records are synthetic test data.
"""

from datetime import date, timedelta

import pytest

from driftline.errors import ConcurrentWriteError, MissingInputError
from driftline.plans.loads import (
    BuoyHistory,
    BuoyObservationsStore,
    SatellitePixels,
    UploadedReadingsStore,
)
from driftline.sources import buoys, files, releases
from driftline.sources.releases import Output
from tests.support import assert_same_rows, make_dataframe, collect_records, parse_utc


def test_publish_replaces_all_outputs_atomically(spark, tmp_path):
    store = Output(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="Nothing has been published"):
        store.current()
    for row_count in (1, 2):
        with store.publish() as release:
            release.write_all(
                first=spark.range(row_count), second=spark.range(row_count)
            )
    with pytest.raises(KeyboardInterrupt), store.publish() as release:
        release.write("first", spark.range(3))
        raise KeyboardInterrupt
    assert [store.current().read(table).count() for table in ("first", "second")] == [
        2,
        2,
    ]


def test_publish_detects_concurrent_writer(spark, tmp_path):
    store = Output(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), store.publish("slow"), store.publish(
        "fast"
    ):
        pass
    assert [release.label for release in store.releases()] == ["fast"]


def test_full_marker_directories_are_listed_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(releases, "_MARKERS_PER_FOLDER", 3)
    store = Output(spark, str(tmp_path))
    labels = [f"load{i}" for i in range(7)]
    for label in labels:
        with store.publish(label):
            pass
    assert [
        release.label for release in Output(spark, str(tmp_path)).releases()
    ] == labels

    list_dir, listed_dirs = files.names_in, []
    monkeypatch.setattr(
        files,
        "names_in",
        lambda session, path: listed_dirs.append(path) or list_dir(session, path),
    )
    assert store.find("load1").number == 2
    assert listed_dirs == [f"{tmp_path}/_published/2"]


def make_report(report_id, observed_day, received_day, **overrides):
    timestamps = {
        "observed_at": parse_utc("2023-01-30T23:30") + timedelta(observed_day),
        "received_at": parse_utc("2023-03-01") + timedelta(received_day),
    }
    return (
        {"report_id": report_id, "buoy_id": 1, "latitude": 1.0, "longitude": 2.0}
        | timestamps
        | overrides
    )


def test_buoy_loads_are_order_independent_and_idempotent(spark, tmp_path):
    shared_reports = [make_report(6, 2, 0), make_report(7, 3, 0, latitude=99.0)]
    first_batch = [
        make_report(1, 0, 0, salinity=1.0),
        make_report(4, 1, 5, salinity=4.0),
        *shared_reports,
    ]
    second_batch = [
        make_report(2, 0, 0),
        make_report(5, 1, 1, salinity=5.0),
        *shared_reports,
    ]
    expected = collect_records(
        buoys.latest_reports(
            make_dataframe(spark, "buoy_reports", first_batch + second_batch)
        )
    )
    for order, batches in (
        ("forward", (first_batch, second_batch)),
        ("backward", (second_batch, first_batch)),
    ):
        store = BuoyObservationsStore(spark, f"{tmp_path}/{order}")
        for i, batch in enumerate(batches):
            store.apply(f"load{i}", make_dataframe(spark, "buoy_reports", batch))
        assert_same_rows(collect_records(store.observations()), expected)

    store.compact()
    store.apply("again", make_dataframe(spark, "buoy_reports", first_batch))
    assert store.changes("observations", "again").isEmpty()
    assert_same_rows(collect_records(store.observations()), expected)
    assert [
        (row.report_id, row.reason) for row in store.read("quarantine").collect()
    ] == [(7, "bad_latitude")]


def test_history_merge_is_atomic_and_safe_to_repeat(spark, tmp_path, monkeypatch):
    base_record = {"buoy_id": 1, "latitude_text": "1", "longitude_text": "2"}
    raw_times = [
        "2023-01-30 23:30",
        "202301312330",
        "2023-02-01T00:30:00+01:00",
        "never",
    ]
    archive = [
        base_record | {"record_id": i, "time_text": text, "salinity": float(i)}
        for i, text in enumerate(raw_times)
    ]
    store = BuoyHistory(spark, str(tmp_path))
    store.seed(make_dataframe(spark, "buoy_archive", archive))

    def collect_history():
        return [
            (row.merge_action, row.salinity)
            for row in store.history().orderBy("observed_at").collect()
        ]

    def merge_then_interrupt(batch_df, write):
        BuoyHistory.merge(store, batch_df, write)
        raise KeyboardInterrupt

    feed_df = make_dataframe(
        spark,
        "buoy_reports",
        [make_report(1, 0, 0), make_report(2, 5, 0, salinity=9.0)],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "merge", merge_then_interrupt)
        store.apply("feed", feed_df)
    assert collect_history() == [("kept", 0), ("kept", 2)]
    store.apply("feed", feed_df)
    assert collect_history() == [("updated", None), ("kept", 2), ("inserted", 9)]
    store.apply(
        "corrected",
        feed_df.unionByName(
            make_dataframe(spark, "buoy_reports", [make_report(3, 5, 1, salinity=8.0)])
        ),
    )
    assert collect_history() == [("updated", None), ("kept", 2), ("inserted", 8)]
    assert [
        (row.record_id, row.reason) for row in store.read("quarantine").collect()
    ] == [(3, "bad_time")]


def test_reissued_tile_replaces_all_pixels_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SatellitePixels, "LOADS_PER_COMPACTION", 2)
    store = SatellitePixels(spark, str(tmp_path))
    base_tile = {
        "obs_date": date(2023, 1, 1),
        "south_lat": 0,
        "west_lon": 0,
        "produced_at": parse_utc("2023-01-02"),
    }
    # The latest version (tile 4) is empty. Tile 3 arrives after it but is stale.
    versions = [
        (1, [1, 2, 3], [0, 1, 2]),
        (2, [None, 5], [1]),
        (4, None, []),
        (3, [7], []),
    ]
    for tile_id, packed_heights, expected_pixels in versions:
        tile = base_tile | {"tile_id": tile_id, "wave_height": packed_heights}
        store.apply(f"tile{tile_id}", make_dataframe(spark, "satellite_tiles", [tile]))
        assert (
            sorted(row.pixel_no for row in store.pixels().collect()) == expected_pixels
        )
    assert all("compacted" in path for path in store.pixels().inputFiles())


def test_reuploaded_file_appends_only_new_lines(spark, tmp_path):
    csv_lines = [
        "Date,Latitude",
        "2023-01-31,1,,,,,,,,,,",
        "cut off",
        "2023-01-31,1,,,,,,,,,,",
        "2023-02-01,1,,,,,,,,,,",
    ]
    rows = [
        {"line_id": i, "file_name": "a.csv", "line_no": i + 1, "line_text": text}
        for i, text in enumerate(csv_lines)
    ]
    store = UploadedReadingsStore(spark, str(tmp_path))
    for batch in (rows[:3], rows):
        store.load(make_dataframe(spark, "reading_lines", batch))
    assert sorted(row.line_id for row in store.read("readings").collect()) == [1, 3, 4]
    assert [tuple(row) for row in store.read("quarantine").collect()] == [
        (2, "a.csv", 3, "cut off", "field_count")
    ]
    assert {path.name for path in tmp_path.glob("*/table=readings/obs_*")} == {
        "obs_month=202301",
        "obs_month=202302",
    }
