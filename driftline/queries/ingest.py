"""Queries that load, validate and fuse the raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.plans import ingest
from driftline.plans.loads import (
    BuoyHistory,
    BuoyObservationsStore,
    SatellitePixels,
    UploadedReadingsStore,
)
from driftline.runtime import new_scratch_path, scratch_scope, stage_to_parquet
from driftline.schemas import POSITION_COLUMNS
from driftline.sources import buoys, csv_files, fusion, trawls
from driftline.sources.releases import MONTH_COLUMN
from driftline.sources.tables import load_table


def _load_raw_sources(spark: SparkSession, data_dir: str) -> ingest.RawSources:
    return ingest.RawSources(
        ingest.build_buoy_source(load_table(spark, data_dir, "buoy_reports")),
        ingest.build_tile_source(load_table(spark, data_dir, "satellite_tiles")),
        ingest.build_sample_source(load_table(spark, data_dir, "trawl_samples")),
    )


def _load_observations(
    spark: SparkSession, data_dir: str, *measure_cols: str
) -> DataFrame:
    return buoys.latest_reports(
        load_table(spark, data_dir, "buoy_reports"), measure_cols
    )


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return trawls.accepted_samples(
        trawls.parse_features(load_table(spark, data_dir, "trawl_samples"))
    )


def csv_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded CSV lines into a typed table and quarantine invalid lines."""
    store = UploadedReadingsStore(spark, new_scratch_path(spark, "uploaded-readings"))
    store.load(load_table(spark, data_dir, "reading_lines"))
    return store.read("readings")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accepted line count and rejection reasons for each uploaded file."""
    return csv_files.audit_files(load_table(spark, data_dir, "reading_lines"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field types of each uploaded file and check them against the declared schema."""
    return csv_files.infer_field_types(load_table(spark, data_dir, "reading_lines"))


def readings_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings to CSV and read the exported files back."""
    release = ingest.export_readings(
        load_table(spark, data_dir, "sensor_readings"),
        new_scratch_path(spark, "csv-export"),
    )
    return csv_files.read_readings_csv(spark, release.path("readings"))


def export_points_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the points of all parseable export documents into a typed table."""
    documents_df = load_table(spark, data_dir, "export_documents")
    return ingest.flatten_exports(
        documents_df, new_scratch_path(spark, "export-points")
    ).read("points")


def buoy_archive_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the buoy archive's time and coordinate strings into UTC timestamps and signed degrees."""
    standardised_df = buoys.standardise_archive(
        load_table(spark, data_dir, "buoy_archive")
    )
    return standardised_df.select(
        "record_id", "buoy_id", "observed_at", *POSITION_COLUMNS, "is_valid"
    )


def buoy_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated buoy observations, with corrections replacing earlier reports."""
    store = BuoyObservationsStore(spark, new_scratch_path(spark, "buoy-observations"))
    store.apply("feed", load_table(spark, data_dir, "buoy_reports"))
    return store.observations()


def buoy_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the buoy history from the logger archive and upsert the live feed into it."""
    store = BuoyHistory(spark, new_scratch_path(spark, "buoy-history"))
    store.seed(load_table(spark, data_dir, "buoy_archive"))
    store.apply("feed", load_table(spark, data_dir, "buoy_reports"))
    return store.history()


def trawl_geojson_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the expedition samples from GeoJSON and quarantine invalid features."""
    raw_samples_df = load_table(spark, data_dir, "trawl_samples")
    return ingest.ingest_samples(
        raw_samples_df, new_scratch_path(spark, "samples")
    ).read("samples")


def satellite_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pixels with measurements from the latest version of each satellite tile."""
    store = SatellitePixels(spark, new_scratch_path(spark, "pixels"))
    store.apply("tiles", load_table(spark, data_dir, "satellite_tiles"))
    return store.pixels()


def netcdf_granule_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surface pixels with measurements from the latest valid version of each NetCDF granule."""
    release = ingest.ingest_granules(
        load_table(spark, data_dir, "satellite_granules"),
        new_scratch_path(spark, "granules"),
    )
    return release.read("pixels").drop(MONTH_COLUMN)


@scratch_scope()
def source_fusion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse buoy, satellite and expedition data into one row per grid cell and day."""
    sources = _load_raw_sources(spark, data_dir)
    return (
        ingest.fuse_sources(sources, new_scratch_path(spark, "fused"))
        .read("fused")
        .drop(MONTH_COLUMN)
    )


@scratch_scope()
def fused_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's training readings from the three raw sources and the coast and river tables."""
    reference_dfs = [
        load_table(spark, data_dir, name) for name in ("coast_points", "river_mouths")
    ]
    release = ingest.build_training_table(
        _load_raw_sources(spark, data_dir),
        *reference_dfs,
        new_scratch_path(spark, "training-table"),
    )
    return release.read("readings")


def trawl_buoy_matchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each expedition sample with the conditions from the nearby buoy observation closest in time."""
    observations_df = _load_observations(spark, data_dir, *fusion.BUOY_CONDITIONS)
    return fusion.match_samples_to_buoys(
        _load_samples(spark, data_dir), observations_df
    )


def distance_to_coast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest shoreline vertex for each buoy observation."""
    positions_df = stage_to_parquet(
        _load_observations(spark, data_dir).select("report_id", *POSITION_COLUMNS)
    )
    return fusion.nearest_coast(
        positions_df, ["report_id"], load_table(spark, data_dir, "coast_points")
    )


def nearest_river_mouth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest river mouth and its discharge for each expedition sample."""
    positions_df = stage_to_parquet(
        _load_samples(spark, data_dir).select("sample_id", *POSITION_COLUMNS)
    )
    return fusion.nearest_river(
        positions_df, ["sample_id"], load_table(spark, data_dir, "river_mouths")
    )
