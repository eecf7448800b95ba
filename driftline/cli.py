"""Command-line interface with one subcommand per batch or streaming job."""

from __future__ import annotations

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from driftline.errors import InputError, MissingInputError
from driftline.models.forest import ForestSettings
from driftline.models.hotspot import ModelSettings
from driftline.network.cells import ZONE_SIZE
from driftline.network.graph import NetworkSettings
from driftline.network.risk import RiskSettings
from driftline.plans import (
    dashboards,
    end_to_end,
    hotspot_map,
    ingest,
    loads,
    network_risk,
    training,
)
from driftline.queries.catalogue import QUERIES
from driftline.runtime import scratch_scope, session_builder
from driftline.schemas import NETWORK_POINTS_SCHEMA, TABLES, UNLABELLED_READINGS_SCHEMA
from driftline.sources.buoys import read_report_files
from driftline.sources.csv_files import read_lines, read_readings
from driftline.sources.exports import export_points, parse_documents, read_export_files
from driftline.sources.incremental import IncrementalStore
from driftline.sources.netcdf import read_granule_files
from driftline.sources.releases import Output, Release, find_published_release
from driftline.sources.tables import (
    fingerprint_files,
    read_known_table,
    read_table,
    stream_table,
)
from driftline.sources.trawls import read_feature_files
from driftline.streaming.fusion import FusedObservationsStore, union_feeds
from driftline.streaming.readings import HotspotAlertsStore, LandedReadingsStore
from driftline.streaming.rolling import LiveScoresStore, RollingCurrentStore
from driftline.streaming.runner import start_stream
from driftline.streaming.zones import LiveZonesStore

Job = Callable[[SparkSession, Namespace], Release | IncrementalStore]

_OPTIONS = {
    "input": {"required": True, "help": "location of the input"},
    "output": {"required": True, "help": "location to publish to"},
    "name": {
        "required": True,
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "csv": {
        "action": "store_true",
        "help": "the input is CSV files, not a Parquet table",
    },
    "json": {
        "action": "store_true",
        "help": "the input is JSON export documents, not a Parquet table",
    },
    "files": {
        "action": "store_true",
        "help": "raw sources are folders of CSV, NetCDF or GeoJSON files, not tables",
    },
    "model": {"required": True, "help": "output location of a training run"},
    "history": {"required": True, "help": "table of past readings"},
    "network": {
        "required": True,
        "help": "output location of the network job or of a whole run",
    },
    "reports": {"required": True, "help": "table of buoy reports"},
    "archive": {"required": True, "help": "table of archived buoy records"},
    "tiles": {
        "required": True,
        "help": "table of satellite tiles; to fuse, also output location of ingest-netcdf",
    },
    "granules": {
        "required": True,
        "help": "table of NetCDF granules, or output location of ingest-netcdf",
    },
    "samples": {"required": True, "help": "table of expedition samples"},
    "coast": {"required": True, "help": "table of shoreline vertices"},
    "rivers": {"required": True, "help": "table of river mouths"},
    "clusters": {
        "type": int,
        "default": ModelSettings.clusters,
        "help": "number of condition clusters",
    },
    "trees": {"type": int, "default": ForestSettings.trees, "help": "number of trees"},
    "depth": {
        "type": int,
        "default": ForestSettings.depth,
        "help": "greatest depth of a tree",
    },
    "seed": {
        "type": int,
        "default": ForestSettings.seed,
        "help": "seed of both model layers",
    },
    "hotspot-quantile": {
        "type": float,
        "default": ModelSettings.hotspot_quantile,
        "help": "share below the hotspots",
    },
    "window-days": {
        "type": int,
        "default": ModelSettings.window_days,
        "help": "days of the rolling current",
    },
    "exact-labels": {
        "action": "store_true",
        "help": "label by the exact, not the estimated, quantile",
    },
    "cell-size": {
        "type": float,
        "default": NetworkSettings.cell_size,
        "help": "side of a cell in degrees",
    },
    "radius": {
        "type": float,
        "default": NetworkSettings.radius,
        "help": "longest link in degrees",
    },
    "neighbours": {
        "type": int,
        "default": NetworkSettings.neighbours,
        "help": "links that each cell picks",
    },
    "pivots": {
        "type": int,
        "help": "estimate path measures from this many sources per component",
    },
    "exact-paths": {
        "action": "store_true",
        "help": "search from every cell, even of a grid finer than the zones",
    },
    "converge-pagerank": {
        "action": "store_true",
        "help": "solve PageRank exactly, as fine grids need",
    },
    "weights": {
        "type": float,
        "nargs": 4,
        "default": RiskSettings.weights,
        "help": "weights of concentration, PageRank, betweenness and degree in the score",
    },
    "tier-cuts": {
        "type": float,
        "nargs": 3,
        "default": RiskSettings.tier_cuts,
        "help": "relative ranks between tiers",
    },
    "no-document": {
        "action": "store_true",
        "help": "write only the tables, not the single JSON file",
    },
    "interval": {
        "help": "keep running with a batch at this interval, like '1 minute'; by default, catch up and end"
    },
    "files-per-batch": {"type": int, "help": "most input files in one batch"},
    "compact": {
        "action": "store_true",
        "help": "afterwards, rewrite the stored tables as one release",
    },
}
_MODEL_OPTIONS = (
    "clusters",
    "trees",
    "depth",
    "seed",
    "hotspot-quantile",
    "window-days",
)
_NETWORK_OPTIONS = ("cell-size", "radius", "neighbours")
_RISK_OPTIONS = ("weights", "tier-cuts", "pivots", "exact-paths", "converge-pagerank")
_STREAM_OPTIONS = ("interval", "files-per-batch", "compact")

_FILE_READERS = {
    "buoy_reports": read_report_files,
    "satellite_granules": read_granule_files,
    "trawl_samples": read_feature_files,
}

_COMMANDS: dict[Job, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand with the given options plus ``--output``.

    The function's name and docstring become the command name and help text. A trailing ``?`` makes a normally
    required option optional.
    """

    def register(job: Job) -> Job:
        _COMMANDS[job] = (*options, "output")
        return job

    return register


def _read_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    if release := _find_training_release(spark, args):
        return read_export_files(spark, release.path("document"))
    if args.json:
        return read_export_files(spark, args.input)
    return read_known_table(spark, args.input, "export_documents")


def _find_training_release(spark: SparkSession, args: Namespace) -> Release | None:
    """Return the training release published at ``--input``, or None if it is not a training output."""
    return find_published_release(spark, args.input, "predictions", "predictions")


def _read_points(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.input:
        raise MissingInputError(
            "There are no stored network results; name the points with --input"
        )
    if args.json:
        return export_points(parse_documents(_read_documents(spark, args)))
    release = _find_training_release(spark, args)
    return read_table(
        spark,
        release.path("predictions") if release else args.input,
        NETWORK_POINTS_SCHEMA,
    )


def _read_raw_input(
    spark: SparkSession, args: Namespace, path: str, table_name: str
) -> DataFrame:
    return (
        _FILE_READERS[table_name](spark, path)
        if args.files
        else read_known_table(spark, path, table_name)
    )


def _read_pixel_source(spark: SparkSession, args: Namespace) -> ingest.Source:
    path = args.granules if "granules" in args else args.tiles
    if release := find_published_release(spark, path, "pixels", "pixels"):
        return ingest.Source(release.read("pixels"), release.read("quarantine"))
    if args.files or "granules" in args:
        return ingest.build_granule_source(
            _read_raw_input(spark, args, path, "satellite_granules")
        )
    return ingest.build_tile_source(read_known_table(spark, path, "satellite_tiles"))


def _read_raw_sources(
    spark: SparkSession, args: Namespace, archive: DataFrame | None = None
) -> ingest.RawSources:
    return ingest.RawSources(
        ingest.build_buoy_source(
            _read_raw_input(spark, args, args.reports, "buoy_reports"), archive
        ),
        _read_pixel_source(spark, args),
        ingest.build_sample_source(
            _read_raw_input(spark, args, args.samples, "trawl_samples")
        ),
    )


def _read_sites(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    return read_known_table(spark, args.coast, "coast_points"), read_known_table(
        spark, args.rivers, "river_mouths"
    )


def _model_settings(args: Namespace) -> ModelSettings:
    return ModelSettings(
        clusters=args.clusters,
        forest=ForestSettings(args.trees, args.depth, args.seed),
        hotspot_quantile=args.hotspot_quantile,
        window_days=args.window_days,
    )


def _risk_settings(args: Namespace) -> RiskSettings:
    if args.exact_paths and args.pivots is not None:
        raise InputError("--pivots and --exact-paths exclude each other")
    if args.cell_size < ZONE_SIZE and args.pivots is None and not args.exact_paths:
        raise InputError(
            "Exact paths cost the square of the cells; on a fine grid, name --pivots or --exact-paths"
        )
    return RiskSettings(
        tuple(args.weights), tuple(args.tier_cuts), args.pivots, args.converge_pagerank
    )


def _run_settings(args: Namespace) -> dict[str, object]:
    return {
        "csv": args.csv,
        "model_settings": _model_settings(args),
        "network_settings": _network_settings(args),
        "risk_settings": _risk_settings(args),
    }


def _network_settings(args: Namespace) -> NetworkSettings:
    return NetworkSettings(args.cell_size, args.radius, args.neighbours)


def _apply_load(
    store: IncrementalStore, path: str, table_name: str
) -> IncrementalStore:
    """Apply the files at ``path`` as one idempotent load, skipped if the same files were already loaded."""
    store.apply(
        fingerprint_files(store.spark, path),
        read_known_table(store.spark, path, table_name),
    )
    return store


def _read_stream(
    spark: SparkSession, args: Namespace, table_name: str, path: str | None = None
) -> DataFrame:
    return stream_table(
        spark, path or args.input, TABLES[table_name], args.files_per_batch
    )


def _run_stream(
    stream: DataFrame, store: IncrementalStore, args: Namespace
) -> IncrementalStore:
    start_stream(stream, store, args.interval).awaitTermination()
    return store


@_register_command("input", "csv", *_MODEL_OPTIONS, "exact-labels")
def train(spark: SparkSession, args: Namespace) -> Release:
    """Train the two-layer hotspot model and publish it with its predictions and metrics."""
    readings = read_readings(spark, args.input, csv=args.csv)
    return training.train_hotspot_model(
        readings, args.output, _model_settings(args), exact_labels=args.exact_labels
    )


@_register_command("input", "csv", *_MODEL_OPTIONS)
def validate(spark: SparkSession, args: Namespace) -> Release:
    """Train the model on earlier readings and evaluate it on later ones."""
    readings = read_readings(spark, args.input, csv=args.csv)
    return training.validate_on_later_readings(
        readings, args.output, _model_settings(args)
    )


@_register_command("input", "history", "model")
def score(spark: SparkSession, args: Namespace) -> Release:
    """Score new readings with a saved model."""
    new_readings = read_table(spark, args.input, UNLABELLED_READINGS_SCHEMA)
    return training.score_readings(
        new_readings, read_readings(spark, args.history), args.model, args.output
    )


@_register_command("input", "json", *_NETWORK_OPTIONS, *_RISK_OPTIONS, "no-document")
def network(spark: SparkSession, args: Namespace) -> Release:
    """Build the pollution network from scored points or a training run, and rank its zones by spread risk."""
    return network_risk.analyse_points(
        _read_points(spark, args),
        args.output,
        _network_settings(args),
        _risk_settings(args),
        with_document=not args.no_document,
    )


@_register_command("input", "csv", *_MODEL_OPTIONS, *_NETWORK_OPTIONS, *_RISK_OPTIONS)
def readings_to_risk(spark: SparkSession, args: Namespace) -> Release:
    """Run all stages from raw readings to risk zones, resuming after the last completed stage."""
    return end_to_end.readings_to_risk(
        spark, args.input, args.output, **_run_settings(args)
    )


@_register_command("input", "csv", *_MODEL_OPTIONS, *_NETWORK_OPTIONS, *_RISK_OPTIONS)
def readings_to_dashboards(spark: SparkSession, args: Namespace) -> Release:
    """Run all stages from raw readings to risk zones, then publish both dashboards."""
    return end_to_end.readings_to_dashboards(
        spark, args.input, args.output, **_run_settings(args)
    )


@_register_command(
    "reports",
    "archive?",
    "granules",
    "samples",
    "files",
    "coast",
    "rivers",
    *_MODEL_OPTIONS,
)
def raw_sources_to_map(spark: SparkSession, args: Namespace) -> Release:
    """Fuse the raw sources, train on sampled cell-days, and map predicted hotspots for all cell-days."""
    archive = (
        read_known_table(spark, args.archive, "buoy_archive") if args.archive else None
    )
    sources = _read_raw_sources(spark, args, archive)
    return hotspot_map.map_hotspots(
        sources, *_read_sites(spark, args), args.output, _model_settings(args)
    )


@_register_command("input", "json", *_NETWORK_OPTIONS)
def export_networks(spark: SparkSession, args: Namespace) -> Release:
    """Analyse the network of each export document independently."""
    return network_risk.analyse_exports(
        _read_documents(spark, args), args.output, _network_settings(args)
    )


@_register_command("input", "json")
def model_dashboard(spark: SparkSession, args: Namespace) -> Release:
    """Publish the model dashboard tables from a training run or export documents."""
    if release := _find_training_release(spark, args):
        return dashboards.publish_training_dashboard(release, args.output)
    return dashboards.publish_model_dashboard(_read_documents(spark, args), args.output)


@_register_command("input?", "json", "network")
def network_dashboard(spark: SparkSession, args: Namespace) -> Release:
    """Publish the network dashboard tables, first running the network job if it has no results."""
    return dashboards.publish_network_dashboard(
        spark, lambda: _read_points(spark, args), args.network, args.output
    )


@_register_command("input", "json")
def report_figures(spark: SparkSession, args: Namespace) -> Release:
    """Publish the written report's figures from export documents."""
    return dashboards.publish_report_figures(_read_documents(spark, args), args.output)


@_register_command("input")
def map_samples(spark: SparkSession, args: Namespace) -> Release:
    """Publish a bounded map sample of each run's scored points."""
    return dashboards.publish_map_samples(
        read_known_table(spark, args.input, "scored_points"), args.output
    )


@_register_command("input", "json")
def flatten_exports(spark: SparkSession, args: Namespace) -> Release:
    """Flatten the points in export documents into a table."""
    return ingest.flatten_exports(_read_documents(spark, args), args.output)


@_register_command("input")
def export_csv(spark: SparkSession, args: Namespace) -> Release:
    """Write a table of readings as CSV files with a header row."""
    return ingest.export_readings(read_readings(spark, args.input), args.output)


@_register_command("input", "files")
def ingest_samples(spark: SparkSession, args: Namespace) -> Release:
    """Load expedition samples from GeoJSON features."""
    return ingest.ingest_samples(
        _read_raw_input(spark, args, args.input, "trawl_samples"), args.output
    )


@_register_command("input")
def ingest_netcdf(spark: SparkSession, args: Namespace) -> Release:
    """Load a directory of NetCDF satellite granules into pixel rows."""
    return ingest.ingest_granules(read_granule_files(spark, args.input), args.output)


@_register_command("reports", "tiles", "samples", "files")
def fuse(spark: SparkSession, args: Namespace) -> Release:
    """Fuse buoy, satellite and expedition data by grid cell and day."""
    return ingest.fuse_sources(_read_raw_sources(spark, args), args.output)


@_register_command("reports", "tiles", "samples", "files", "coast", "rivers")
def training_table(spark: SparkSession, args: Namespace) -> Release:
    """Build the readings table for model training from the raw sources."""
    return ingest.build_training_table(
        _read_raw_sources(spark, args), *_read_sites(spark, args), args.output
    )


@_register_command("name", "input")
def query(spark: SparkSession, args: Namespace) -> Release:
    """Run a predefined query on a directory of tables and publish the result under the query's name."""
    with Output(spark, args.output).publish() as release:
        release.write(args.name, QUERIES[args.name](spark, args.input))
    return release


@_register_command("input", "csv", "compact")
def load_csv(spark: SparkSession, args: Namespace) -> IncrementalStore:
    """Load uploaded CSV files, or a table of CSV lines, into the typed readings table, quarantining invalid lines."""
    store = loads.UploadedReadingsStore(spark, args.output)
    store.load(
        read_lines(spark, args.input)
        if args.csv
        else read_known_table(spark, args.input, "reading_lines")
    )
    return store


@_register_command("input", "compact")
def load_buoys(spark: SparkSession, args: Namespace) -> IncrementalStore:
    """Merge buoy reports into the table of latest observations."""
    return _apply_load(
        loads.BuoyObservationsStore(spark, args.output), args.input, "buoy_reports"
    )


@_register_command("archive", "reports", "compact")
def load_buoy_history(spark: SparkSession, args: Namespace) -> IncrementalStore:
    """Merge buoy reports into the history table, which is seeded from the logger archive."""
    store = loads.BuoyHistory(spark, args.output)
    store.seed(read_known_table(spark, args.archive, "buoy_archive"))
    return _apply_load(store, args.reports, "buoy_reports")


@_register_command("input", "compact")
def load_tiles(spark: SparkSession, args: Namespace) -> IncrementalStore:
    """Merge satellite tiles into the pixel table."""
    return _apply_load(
        loads.SatellitePixels(spark, args.output), args.input, "satellite_tiles"
    )


@_register_command("input", "compact")
def load_rolling_current(spark: SparkSession, args: Namespace) -> IncrementalStore:
    """Incrementally update the rolling current from new input files, including late-arriving readings."""
    store = RollingCurrentStore(spark, args.output)
    schema = read_known_table(spark, args.input, "sensor_readings").schema
    store.apply_new_files(
        args.input, lambda paths: spark.read.schema(schema).parquet(*paths)
    )
    return store


@_register_command("input", *_STREAM_OPTIONS)
def stream_readings(spark: SparkSession, args: Namespace) -> IncrementalStore:
    """Ingest a stream of readings, storing each reading exactly once."""
    return _run_stream(
        _read_stream(spark, args, "sensor_readings"),
        LandedReadingsStore(spark, args.output),
        args,
    )


@_register_command("input", *_STREAM_OPTIONS)
def stream_zones(spark: SparkSession, args: Namespace) -> IncrementalStore:
    """Keep the zone table up to date from a stream of scored points."""
    return _run_stream(
        _read_stream(spark, args, "scored_points"),
        LiveZonesStore(spark, args.output),
        args,
    )


@_register_command("input", *_STREAM_OPTIONS)
def stream_rolling_current(spark: SparkSession, args: Namespace) -> IncrementalStore:
    """Keep the rolling current up to date from a stream of readings."""
    return _run_stream(
        _read_stream(spark, args, "sensor_readings"),
        RollingCurrentStore(spark, args.output),
        args,
    )


@_register_command("input", "history", *_STREAM_OPTIONS)
def stream_alerts(spark: SparkSession, args: Namespace) -> IncrementalStore:
    """Raise alerts for streamed readings above the hotspot threshold computed from historical readings."""
    store = HotspotAlertsStore(spark, args.output)
    store.fix_threshold(read_readings(spark, args.history))
    return _run_stream(_read_stream(spark, args, "sensor_readings"), store, args)


@_register_command("input", "history", "model", *_STREAM_OPTIONS)
def stream_scores(spark: SparkSession, args: Namespace) -> IncrementalStore:
    """Score a stream of new readings with a saved model."""
    store = LiveScoresStore(spark, args.output, training.load_model(spark, args.model))
    store.seed(read_readings(spark, args.history))
    return _run_stream(_read_stream(spark, args, "incoming_readings"), store, args)


@_register_command("reports", "tiles", *_STREAM_OPTIONS)
def stream_fusion(spark: SparkSession, args: Namespace) -> IncrementalStore:
    """Enrich streamed buoy observations with the co-located pixel from the satellite stream."""
    reports = _read_stream(spark, args, "buoy_reports", args.reports)
    tiles = _read_stream(spark, args, "satellite_tiles", args.tiles)
    return _run_stream(
        union_feeds(reports, tiles), FusedObservationsStore(spark, args.output), args
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="driftline", description="Ocean microplastic analytics on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for job, options in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        for option in options:
            name = option.removesuffix("?")
            subcommand.add_argument(
                f"--{name}",
                **_OPTIONS[name] | ({} if name == option else {"required": False}),
            )
        subcommand.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its output path, and return the exit code (2 for invalid input)."""
    args = _build_parser().parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"driftline {args.job.__name__}").getOrCreate()
    )
    try:
        with scratch_scope():
            result = args.job(spark, args)
    except InputError as error:
        print(f"driftline: {error}", file=sys.stderr)
        return 2
    if isinstance(result, Release):
        print(result.path(""))
    else:
        if args.compact:
            result.compact()
        print(result.output.root)
    return 0
