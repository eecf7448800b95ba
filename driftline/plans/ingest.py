"""Full-load jobs that ingest raw sources into clean tables and quarantine invalid records."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.runtime import run_concurrently, scratch_scope, stage_to_parquet
from driftline.sources import buoys, fusion, netcdf, satellite, trawls
from driftline.sources.csv_files import write_readings_csv
from driftline.sources.exports import (
    export_points,
    parse_documents,
    unreadable_documents,
)
from driftline.sources.releases import Output, Release


class Source(NamedTuple):
    """The valid and rejected rows of a raw source. Each rejected row has a ``reason``."""

    rows: DataFrame
    rejected: DataFrame


class RawSources(NamedTuple):
    observations: Source
    pixels: Source
    samples: Source


def build_buoy_source(
    reports_df: DataFrame, archive_df: DataFrame | None = None
) -> Source:
    """Build buoy observations from table or CSV reports, optionally merged with the logger archive."""
    if "malformed_line" in reports_df.columns:
        lines_df = stage_to_parquet(reports_df)
        valid_df, rejected_df = build_buoy_source(
            lines_df.filter("malformed_line IS NULL").drop("malformed_line"), archive_df
        )
        malformed_df = lines_df.filter("malformed_line IS NOT NULL").withColumn(
            "reason", F.lit("malformed")
        )
        return Source(
            valid_df, rejected_df.unionByName(malformed_df, allowMissingColumns=True)
        )
    if archive_df is None:
        return Source(
            buoys.latest_reports(reports_df), buoys.rejected_observations(reports_df)
        )
    standardised_df = stage_to_parquet(buoys.standardise_archive(archive_df))
    rejected_df = buoys.rejected_observations(
        reports_df.unionByName(standardised_df, allowMissingColumns=True)
    )
    return Source(buoys.merge_history(standardised_df, reports_df), rejected_df)


def build_tile_source(tiles_df: DataFrame) -> Source:
    return Source(satellite.latest_pixels(tiles_df), satellite.empty_tiles(tiles_df))


def build_granule_source(granules_df: DataFrame) -> Source:
    decoded_df = stage_to_parquet(netcdf.decode_granules(granules_df))
    return Source(
        netcdf.latest_pixels(decoded_df), netcdf.rejected_granules(decoded_df)
    )


def build_sample_source(raw_samples_df: DataFrame) -> Source:
    parsed_df = stage_to_parquet(trawls.parse_features(raw_samples_df).drop("notes"))
    return Source(
        trawls.accepted_samples(parsed_df), trawls.rejected_features(parsed_df)
    )


@scratch_scope()
def ingest_samples(raw_samples_df: DataFrame, output_path: str) -> Release:
    """Publish valid expedition samples to ``samples`` and rejected GeoJSON features to ``quarantine``."""
    parsed_df = stage_to_parquet(trawls.parse_features(raw_samples_df))
    with Output(raw_samples_df.sparkSession, output_path).publish() as release:
        release.write_all(
            samples=trawls.accepted_samples(parsed_df, with_notes=True),
            quarantine=trawls.rejected_features(parsed_df),
        )
    return release


def flatten_exports(documents_df: DataFrame, output_path: str) -> Release:
    """Publish the ``points`` of all parseable exports and write the remaining documents to ``quarantine``."""
    with Output(documents_df.sparkSession, output_path).publish() as release:
        release.write_all(
            points=export_points(parse_documents(documents_df)),
            quarantine=unreadable_documents(documents_df),
        )
    return release


@scratch_scope()
def ingest_granules(granules_df: DataFrame, output_path: str) -> Release:
    """Publish the ``pixels`` of NetCDF granules, partitioned by month, and list rejected files in ``quarantine``."""
    pixels_df, rejected_df = build_granule_source(granules_df)
    with Output(granules_df.sparkSession, output_path).publish() as release:
        release.write("pixels", pixels_df, by_month=True)
        release.write("quarantine", rejected_df)
    return release


def export_readings(readings_df: DataFrame, output_path: str) -> Release:
    """Publish a ``readings`` directory of CSV files with headers, as input for the model job."""
    with Output(readings_df.sparkSession, output_path).publish() as release:
        write_readings_csv(readings_df, release.path("readings"))
    return release


def write_fused(release: Release, sources: RawSources) -> DataFrame:
    """Fuse the sources by cell and day, then write ``fused``, partitioned by month, and each source's rejected rows."""
    fused_df = fusion.fuse_by_cell_and_day(*(source.rows for source in sources))
    rejected_tables = {
        f"rejected_{name}": source.rejected
        for name, source in zip(("reports", "tiles", "samples"), sources)
    }
    write_tasks = lambda: release.write(
        "fused", fused_df, by_month=True
    ), lambda: release.write_all(**rejected_tables)
    return run_concurrently(release.spark, *write_tasks)[0]


def fuse_sources(sources: RawSources, output_path: str) -> Release:
    """Publish the fused table and rejected rows from ``write_fused`` as a new release."""
    with Output(sources.samples.rows.sparkSession, output_path).publish() as release:
        write_fused(release, sources)
    return release


def build_training_table(
    sources: RawSources, coast_df: DataFrame, rivers_df: DataFrame, output_path: str
) -> Release:
    """Publish ``readings`` for the model job, with one row per cell and day that has expedition samples."""
    fused_df = fusion.fuse_by_cell_and_day(*(source.rows for source in sources))
    with Output(fused_df.sparkSession, output_path).publish() as release:
        release.write(
            "readings", fusion.build_training_readings(fused_df, coast_df, rivers_df)
        )
    return release
