"""End-to-end tests for the CLI jobs and the outputs they pass to downstream jobs."""

import json
import os
from contextlib import suppress
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from driftline.cli import main
from driftline.plans import end_to_end
from driftline.plans.loads import UploadedReadingsStore
from driftline.schemas import CSV_READINGS_SCHEMA, FILE_COLUMN_NAMES
from driftline.sources.releases import Output
from driftline.streaming.rolling import RollingCurrentStore
from driftline.streaming.zones import LiveZonesStore
from tests.brute_force import ReferenceGraph, cell_means
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    write_data_dir,
    get_dataset_path,
    index_by_key,
    collect_records,
    parse_utc,
)

SMALL_FOREST_ARGS = ("--trees", 3, "--depth", 4)
COARSE_GRID_ARGS = ("--cell-size", 30, "--radius", 45)


def table(name):
    return os.path.join(get_dataset_path("sf0.001"), f"{name}.parquet")


def read_single_file(directory):
    (part_file,) = Path(directory).glob("part-*")
    return part_file.read_text()


@pytest.fixture(scope="module")
def job(spark, tmp_path_factory):
    """Return a function that runs a CLI command and returns the release store for its output."""

    def run_job(*args, output=None):
        output = output or tmp_path_factory.mktemp("output")
        assert main([*map(str, args), "--output", str(output)]) == 0
        return Output(spark, str(output))

    return run_job


@pytest.fixture(scope="module")
def trained(job):
    """Train a model on the CSV output of the export job and return the published release."""
    csv_dir = (
        job("export-csv", "--input", table("sensor_readings"))
        .current()
        .path("readings")
    )
    assert read_single_file(csv_dir).splitlines()[0] == ",".join(
        FILE_COLUMN_NAMES[name] for name in CSV_READINGS_SCHEMA.names
    )
    return job("train", "--input", csv_dir, "--csv", *SMALL_FOREST_ARGS).current()


@pytest.fixture(scope="module")
def export(trained):
    return json.loads(read_single_file(trained.path("document")))


def test_training_publishes_all_predictions_and_sampled_document(trained, export):
    assert (
        len(index_by_key(collect_records(trained.read("predictions")), "reading_id"))
        == 2000
    )
    importances = {
        FILE_COLUMN_NAMES[row.feature]: row.importance
        for row in trained.read("importances").collect()
    }
    assert export["metrics"] == trained.read("metrics").first().asDict() | {
        "feature_importances": importances
    }
    assert len(importances) == 11 and 130 < len(export["points"]) < 270


def test_scoring_uses_saved_model(job, trained):
    input_args = (
        "--input",
        table("incoming_readings"),
        "--history",
        table("sensor_readings"),
    )
    scores = index_by_key(
        collect_records(
            job("score", *input_args, "--model", trained.root).current().read("scores")
        ),
        "reading_id",
    )
    assert set(scores) == set(
        pq.read_table(table("incoming_readings"))["reading_id"].to_pylist()
    )


def test_model_dashboard_reads_training_document(job, trained, export):
    dashboard = job(
        "model-dashboard", "--json", "--input", trained.path("document")
    ).current()
    assert (
        dashboard.read("headline").first().accuracy_percent
        == 100 * export["metrics"]["rf_accuracy"]
    )
    assert dashboard.read("map_points").count() == len(export["points"])
    assert sum(row.total for row in dashboard.read("cluster_counts").collect()) == len(
        export["points"]
    )
    assert dashboard.read("importances").count() == 11


def test_network_job_reads_training_document_and_feeds_dashboard(job, trained, export):
    network_args = ("--cell-size", 10, "--radius", 25, "--neighbours", 3)
    network = job(
        "network", "--json", "--input", trained.path("document"), *network_args
    ).current()
    graph = ReferenceGraph(
        cell_means(
            [{k.lower(): v for k, v in point.items()} for point in export["points"]], 10
        ),
        25,
        3,
    )
    document = json.loads(read_single_file(network.path("document")))
    assert document["summary"] == network.read("summary").first().asDict()
    assert graph.summary().items() <= document["summary"].items()
    assert [node["node_id"] for node in document["nodes"]] == [
        row["node_id"] for row in graph.risk
    ]
    assert_same_rows(
        document["nodes"],
        collect_records(
            network.read("nodes").withColumnRenamed("cluster_label", "cluster")
        ),
    )
    assert_same_rows(document["edges"], collect_records(network.read("edges")))

    # The dashboard reads the saved network results, so it does not need the input points.
    dashboard = job("network-dashboard", "--network", network.root).current()
    assert (
        dashboard.read("headline").first().top_risk_score
        == graph.risk[0]["spread_risk_score"]
    )
    assert_same_rows(
        collect_records(dashboard.read("top_corridors")), graph.top("betweenness", 20)
    )
    row_counts = {
        name: dashboard.read(name).count()
        for name in ("map_nodes", "top_influence", "tier_counts", "alerts")
    }
    alert_count = sum(row["risk_tier"] in ("Critical", "High") for row in graph.risk)
    assert row_counts == {
        "map_nodes": len(graph.nodes),
        "top_influence": 20,
        "tier_counts": 4,
        "alerts": min(alert_count, 30),
    }


def test_downstream_jobs_need_only_upstream_output_paths(job, trained):
    predictions = collect_records(trained.read("predictions"))
    headline = (
        job("model-dashboard", "--input", trained.root)
        .current()
        .read("headline")
        .first()
    )
    assert (headline.point_count, headline.hotspot_count) == (
        2000,
        sum(row["hotspot"] for row in predictions),
    )

    network = job(
        "network", "--input", trained.root, "--no-document", *COARSE_GRID_ARGS
    ).current()
    dashboard = job("network-dashboard", "--network", network.root).current()
    graph = ReferenceGraph(cell_means(predictions, 30), 45)
    assert not network.has("document")
    assert_same_rows(
        collect_records(dashboard.read("top_corridors")), graph.top("betweenness", 20)
    )


def test_each_export_yields_document_or_skip_reason(job, tmp_path):
    # The malformed document is synthetic test data.
    single_point_json = json.dumps(
        {
            "points": [
                {"Latitude": -0.1, "Longitude": 7.5, "Microplastic_Concentration": 2}
            ]
        }
    )
    rows = [
        {"export_id": i, "document_json": text}
        for i, text in enumerate(
            [single_point_json, single_point_json[:-3], '{"points": []}']
        )
    ]
    input_dir = write_data_dir(tmp_path, export_documents=rows)
    release = job(
        "export-networks", "--input", f"{input_dir}/export_documents.parquet"
    ).current()
    assert sorted(map(tuple, release.read("skipped").collect())) == [
        (1, "unreadable"),
        (2, "no_usable_points"),
    ]
    lines = [
        line
        for part_file in Path(release.path("documents")).glob("part-*")
        for line in part_file.read_text().splitlines()
    ]
    (document,) = map(json.loads, lines)
    assert (
        document["export_id"],
        document["edges"],
        document["summary"]["top_risk_node"],
    ) == (0, [], "0.0_10.0")
    assert [(node["risk_tier"], node["pagerank"]) for node in document["nodes"]] == [
        ("Critical", 1)
    ]


def test_map_samples_writes_one_file_per_run(job):
    release = job("map-samples", "--input", table("scored_points")).current()
    for row in release.read("samples").collect():
        assert (
            read_single_file(release.path(f"documents/run_id={row.run_id}")).strip()
            == row.document_json
        )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, job, tmp_path, monkeypatch
):
    args = (
        "readings-to-risk",
        "--input",
        table("sensor_readings"),
        *SMALL_FOREST_ARGS,
        *COARSE_GRID_ARGS,
    )

    def list_stage_releases():
        stages = ("features", "model", "predictions", "network")
        return [Output(spark, f"{tmp_path}/{stage}").releases() for stage in stages]

    def write_partial_then_interrupt(release, model, features_df):
        release.write("predictions", features_df.limit(1000))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(end_to_end, "write_model_results", write_partial_then_interrupt)
        job(*args, output=tmp_path)
    releases_before_resume = list_stage_releases()
    job(*args, output=tmp_path)
    assert [len(releases) for releases in releases_before_resume] == [
        1,
        1,
        0,
        0,
    ] and list_stage_releases()[:2] == releases_before_resume[:2]

    (predictions,), (network,) = list_stage_releases()[2:]
    points = collect_records(predictions.read("predictions"))
    zones = collect_records(network.read("zones"))
    valid_points = [
        point for point in points if point["microplastic_concentration"] >= 0
    ]
    assert len(points) == 2000 and sum(zone["point_count"] for zone in zones) == len(
        valid_points
    )
    predicted_count = sum(
        zone["point_count"] * zone["predicted_ratio"] for zone in zones
    )
    assert predicted_count == pytest.approx(
        sum(point["prediction"] for point in valid_points)
    )
    dashboard = job(
        "network-dashboard",
        "--network",
        tmp_path,
        output=tmp_path / "network-dashboard",
    )
    assert network.has("document") and dashboard.current().read(
        "map_nodes"
    ).count() == len(zones)

    # Changing the settings reruns the stages and refreshes both dashboards.
    override_args = (
        "--hotspot-quantile",
        0.5,
        "--window-days",
        0,
        "--weights",
        1,
        0,
        0,
        0,
        "--tier-cuts",
        0.5,
        0.5,
        1,
    )
    headline = job(
        "readings-to-dashboards", *args[1:], *override_args, output=tmp_path
    ).root
    headline = Output(spark, f"{headline}/headline").current().read("headline").first()
    assert (
        headline.hotspot_count == pytest.approx(1000, abs=20)
        and headline.high_risk_zones == 0
    )
    assert (
        headline.top_risk_node
        == max(zones, key=lambda zone: zone["avg_concentration"])["node_id"]
    )
    assert (
        dashboard.current().read("summary").first().critical_zones
        == headline.critical_zones
        == len(zones) // 2
    )
    features_with_counts_df = (
        list_stage_releases()[0][-1]
        .read("features")
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY grid_lat, grid_lon, obs_date) AS n"
        )
    )
    assert features_with_counts_df.filter(
        "n = 1 AND abs(rolling_30d_current - ocean_current_velocity) > 1e-9"
    ).isEmpty()


def test_csv_directory_load_is_idempotent(spark, job, tmp_path):
    # The invalid line is synthetic test data.
    (tmp_path / "upload.csv").write_text(
        "Date,Latitude\r\n2023-01-31,1,,,,,,,,,,\r\n2023-01-32,1,,,,,,,,,,\r\n"
    )
    output = job("load-csv", "--csv", "--input", tmp_path)
    store = UploadedReadingsStore(
        spark,
        job(
            "load-csv", "--csv", "--compact", "--input", tmp_path, output=output.root
        ).root,
    )
    assert store.read("readings").count() == 1
    assert [
        (row.line_no, row.reason) for row in store.read("quarantine").collect()
    ] == [(3, "bad_date")]

    (tmp_path / "upload.csv").write_text("Date,Latitude\r\n2023-01-31,2,,,,,,,,,,\r\n")
    job("load-csv", "--csv", "--input", tmp_path, output=output.root)
    assert sorted(row.latitude for row in store.read("readings").collect()) == [1, 2]


def test_incremental_load_ingests_only_new_files(spark, job, tmp_path, capsys):
    def write_readings(file_name, *velocities):
        rows = [
            {"obs_date": date(2023, 1, 1), "ocean_current_velocity": velocity}
            for velocity in velocities
        ]
        pq.write_table(make_arrow_table("sensor_readings", rows), tmp_path / file_name)

    write_readings("first load.parquet", 1.0)
    output = job("load-rolling-current", "--input", tmp_path).root
    write_readings("second.parquet", 2.0)
    for _ in range(2):
        job("load-rolling-current", "--input", tmp_path, output=output)
    (cell_day,) = RollingCurrentStore(spark, output).cell_days().collect()
    assert (cell_day.day_count, cell_day.rolling_30d_current) == (2, 1.5)

    write_readings("second.parquet", 2.0, 3.0)
    assert (
        main(["load-rolling-current", "--input", str(tmp_path), "--output", output])
        == 2
    )
    assert "second.parquet has changed" in capsys.readouterr().err


def test_fusion_from_raw_files_matches_fusion_from_tables(job, tmp_path):
    for subdir in ("reports", "granules", "samples"):
        (tmp_path / subdir).mkdir()
    reports = pq.read_table(table("buoy_reports"))
    pyarrow.csv.write_csv(
        reports.select(reports.column_names[::-1]), tmp_path / "reports.csv"
    )
    # The malformed last line and the truncated file are synthetic test data.
    (tmp_path / "reports" / "all.csv").write_text(
        (tmp_path / "reports.csv").read_text().replace("nan", "NaN") + "x,y\n"
    )
    (tmp_path / "samples" / "cut.geojson").write_text(
        '{"type": "FeatureCollection", "features": [{'
    )
    features = []
    feature_json_by_id = {
        row["sample_id"]: row["feature_json"]
        for row in pq.read_table(table("trawl_samples")).to_pylist()
    }
    for feature_json in feature_json_by_id.values():
        with suppress(TypeError, ValueError):
            features.append(json.loads(feature_json))
    (tmp_path / "samples" / "all.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    for row in pq.read_table(table("satellite_granules")).to_pylist():
        (tmp_path / "granules" / f"{row['granule_id']}.nc").write_bytes(
            row["content"] or b""
        )

    pixels_dir = job("ingest-netcdf", "--input", tmp_path / "granules").root
    from_tables = job(
        "fuse",
        "--reports",
        table("buoy_reports"),
        "--tiles",
        pixels_dir,
        "--samples",
        table("trawl_samples"),
    )
    source_args = (
        "--reports",
        tmp_path / "reports",
        "--tiles",
        tmp_path / "granules",
        "--samples",
        tmp_path / "samples",
    )
    from_files = job("fuse", "--files", *source_args).current()
    fused_rows = collect_records(from_files.read("fused"))
    assert_same_rows(fused_rows, collect_records(from_tables.current().read("fused")))
    assert all(
        any(row[f"{source}_count"] for row in fused_rows)
        for source in ("report", "pixel", "sample")
    )
    assert (
        from_files.read("rejected_reports")
        .filter("reason = 'malformed'")
        .first()
        .malformed_line
        == "x,y"
    )
    assert (
        from_files.read("rejected_samples").filter("reason = 'unreadable'").count() == 1
    )

    site_args = ("--coast", table("coast_points"), "--rivers", table("river_mouths"))
    source_args = ["--granules" if arg == "--tiles" else arg for arg in source_args]
    map_release = job(
        "raw-sources-to-map", "--files", *source_args, *site_args, *SMALL_FOREST_ARGS
    ).current()
    assert (
        map_release.read("map_layer").count() == len(fused_rows)
        and map_release.read("importances").count() == 11
    )


def test_query_command_publishes_named_query(job):
    release = job(
        "query",
        "--name",
        "run_prediction_accuracy",
        "--input",
        os.path.dirname(table("any")),
    ).current()
    assert (
        sum(
            row.point_count for row in release.read("run_prediction_accuracy").collect()
        )
        == 600
    )


def test_fusion_quarantines_rejected_rows_per_source(job, tmp_path):
    # The invalid rows are synthetic test data.
    report = {
        "report_id": 1,
        "buoy_id": 1,
        "observed_at": parse_utc("2023-01-31T23:59"),
        "latitude": 0.5,
        "longitude": 179.5,
    }
    input_dir = write_data_dir(
        tmp_path,
        buoy_reports=[report, report | {"report_id": 2, "longitude": 361.0}],
        satellite_tiles=[
            {"tile_id": 1, "obs_date": date(2023, 1, 1), "south_lat": 0, "west_lon": 0}
        ],
        trawl_samples=[{"sample_id": 1, "feature_json": '{"geometry":'}],
    )
    sources = {
        "reports": "buoy_reports",
        "tiles": "satellite_tiles",
        "samples": "trawl_samples",
    }
    release = job(
        "fuse",
        *[f"--{option}={input_dir}/{name}.parquet" for option, name in sources.items()],
    ).current()
    reasons = [
        [row.reason for row in release.read(f"rejected_{option}").collect()]
        for option in sources
    ]
    assert reasons == [["bad_longitude"], ["no_measures"], ["unreadable"]]
    (fused_row,) = release.read("fused").collect()
    assert (*fused_row[:6], fused_row.obs_month) == (
        1,
        -180,
        date(2023, 1, 31),
        1,
        0,
        0,
        202301,
    )


def test_stream_processes_available_input_and_terminates(spark, job):
    zones_df = LiveZonesStore(
        spark, job("stream-zones", "--input", table("scored_points")).root
    ).read("zones")
    assert zones_df.count() == len(
        cell_means(pq.read_table(table("scored_points")).to_pylist())
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "command",
    ["train", "train --csv", "network", "model-dashboard --json", "stream-readings"],
)
def test_missing_input_exits_with_clear_error(command, tmp_path, capsys):
    assert (
        main(
            [
                *command.split(),
                "--input",
                f"{tmp_path}/absent",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 2
    )
    assert capsys.readouterr().err == f"driftline: Input not found: {tmp_path}/absent\n"
    assert not (tmp_path / "out").exists()


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("options", ["--cell-size 0.25", "--pivots 8 --exact-paths"])
def test_rejects_missing_or_conflicting_path_search_options(options, tmp_path, capsys):
    assert (
        main(
            [
                "network",
                *options.split(),
                "--input",
                table("scored_points"),
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 2
    )
    assert (
        "--exact-paths" in capsys.readouterr().err and not (tmp_path / "out").exists()
    )


@pytest.mark.usefixtures("spark")
def test_schema_error_lists_mismatched_columns(tmp_path, capsys):
    pq.write_table(
        pa.table({"obs_date": ["2023-01-01"], "latitude": [1.0]}),
        tmp_path / "in.parquet",
    )
    assert (
        main(
            [
                "readings-to-risk",
                "--input",
                f"{tmp_path}/in.parquet",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 2
    )
    assert (
        "obs_date should be date but is string; longitude should be double but is missing"
        in capsys.readouterr().err
    )
