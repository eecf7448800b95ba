"""Data fusion for buoy telemetry, satellite pixels and expedition samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.grid import DEGREE_CELL_COLUMNS, with_degree_cell
from driftline.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_date
from driftline.operators.lookup import LookupTable
from driftline.operators.matchup import match_nearest_in_time
from driftline.operators.nearest import find_nearest_site
from driftline.runtime import checkpoint_dataframe, run_concurrently, stage_to_parquet
from driftline.schemas import CONCENTRATION, CSV_READINGS_SCHEMA, POSITION_COLUMNS
from driftline.sources.buoys import current_speed

MATCHUP_KM = 100.0
MATCHUP_SECONDS = SECONDS_PER_DAY

BUOY_CONDITIONS = ("sea_surface_temperature", "salinity", "wind_speed")
PIXEL_CONDITIONS = ("chlorophyll_concentration", "wave_height")
DISTANCE_COLUMNS = ("distance_from_coastline", "distance_from_river_mouth")


def fuse_by_cell_and_day(
    observations_df: DataFrame, pixels_df: DataFrame, samples_df: DataFrame
) -> DataFrame:
    """Aggregate per-source counts and means for each 1-degree cell and UTC day present in any source.

    The sources are unioned and aggregated once to avoid join fan-out. Ocean current velocity uses satellite data
    where available and falls back to buoy data.
    """
    buoy_df = observations_df.select(
        utc_date("observed_at").alias("obs_date"),
        *POSITION_COLUMNS,
        F.lit(True).alias("is_report"),
        *BUOY_CONDITIONS,
        current_speed().alias("buoy_speed"),
    )
    satellite_df = pixels_df.select(
        "obs_date",
        *POSITION_COLUMNS,
        F.lit(True).alias("is_pixel"),
        *PIXEL_CONDITIONS,
        current_speed().alias("pixel_speed"),
    )
    trawl_df = samples_df.select(
        utc_date("sampled_at").alias("obs_date"),
        *POSITION_COLUMNS,
        "sample_id",
        CONCENTRATION,
    )
    combined_df = buoy_df.unionByName(satellite_df, allowMissingColumns=True)
    combined_df = combined_df.unionByName(trawl_df, allowMissingColumns=True)
    grouped_by_cell_day = with_degree_cell(combined_df, wrap=True).groupBy(
        *DEGREE_CELL_COLUMNS, "obs_date"
    )
    return grouped_by_cell_day.agg(
        F.count("is_report").alias("report_count"),
        F.count("is_pixel").alias("pixel_count"),
        F.count("sample_id").alias("sample_count"),
        *[F.avg(name).alias(name) for name in BUOY_CONDITIONS],
        F.expr("coalesce(avg(pixel_speed), avg(buoy_speed)) AS ocean_current_velocity"),
        *[F.avg(name).alias(name) for name in (*PIXEL_CONDITIONS, CONCENTRATION)],
    )


def nearest_coast(
    points_df: DataFrame, key_columns: list[str], coast_df: DataFrame
) -> DataFrame:
    """Return the nearest shoreline vertex, its shore ID and ``distance_from_coastline`` for each point."""
    nearest_df = find_nearest_site(
        points_df, key_columns, coast_df, "coast_point_id", "distance_from_coastline"
    )
    enriched_df = LookupTable(coast_df.drop(*POSITION_COLUMNS), coast_df.count()).join(
        nearest_df, ["coast_point_id"], "left"
    )
    return enriched_df.select(
        *key_columns, "coast_point_id", "shore_id", "distance_from_coastline"
    )


def nearest_river(
    points_df: DataFrame, key_columns: list[str], rivers_df: DataFrame
) -> DataFrame:
    """Return the nearest river mouth, its name and discharge, and ``distance_from_river_mouth`` for each point."""
    nearest_df = find_nearest_site(
        points_df, key_columns, rivers_df, "river_id", "distance_from_river_mouth"
    )
    enriched_df = LookupTable(
        rivers_df.drop(*POSITION_COLUMNS), rivers_df.count()
    ).join(nearest_df, ["river_id"], "left")
    return enriched_df.select(
        *key_columns, "river_id", "river_name", "discharge", "distance_from_river_mouth"
    )


def with_distances(
    fused_df: DataFrame, coast_df: DataFrame, rivers_df: DataFrame
) -> DataFrame:
    """Add cell coordinates and distances to the nearest coast and river mouth. Expects a materialised ``fused_df``."""
    with_coords_df = fused_df.withColumns(
        {
            axis: F.col(cell)
            for axis, cell in zip(POSITION_COLUMNS, DEGREE_CELL_COLUMNS, strict=True)
        }
    )
    join_keys = list(POSITION_COLUMNS)
    cells_df = with_coords_df.select(join_keys).distinct()
    nearest_coast_df, nearest_river_df = run_concurrently(
        fused_df.sparkSession,
        lambda: nearest_coast(cells_df, join_keys, coast_df),
        lambda: nearest_river(cells_df, join_keys, rivers_df),
    )
    distances_df = nearest_coast_df.join(nearest_river_df, join_keys).select(
        *join_keys, *DISTANCE_COLUMNS
    )
    return with_coords_df.join(distances_df, join_keys).select(
        *with_coords_df.columns, *DISTANCE_COLUMNS
    )


def build_training_readings(
    fused_df: DataFrame, coast_df: DataFrame, rivers_df: DataFrame
) -> DataFrame:
    """Return fused rows with a measured concentration in the model job's twelve-column input schema."""
    return with_distances(
        checkpoint_dataframe(fused_df.filter("sample_count > 0")), coast_df, rivers_df
    ).select(CSV_READINGS_SCHEMA.names)


def match_samples_to_buoys(
    samples_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Enrich each sample with conditions from the buoy observation nearest in time, within 100 km and 24 hours."""
    staged_samples_df, staged_observations_df = run_concurrently(
        samples_df.sparkSession,
        lambda: stage_to_parquet(
            samples_df.select(
                "sample_id", "sampled_at", *POSITION_COLUMNS, CONCENTRATION
            )
        ),
        lambda: stage_to_parquet(
            observations_df.select(
                "report_id",
                "buoy_id",
                "observed_at",
                *POSITION_COLUMNS,
                *BUOY_CONDITIONS,
            )
        ),
    )
    matches_df = match_nearest_in_time(
        staged_samples_df,
        "sample_id",
        "sampled_at",
        staged_observations_df,
        "report_id",
        "observed_at",
        max_km=MATCHUP_KM,
        max_seconds=MATCHUP_SECONDS,
    )
    enriched_df = LookupTable(
        staged_observations_df, staged_observations_df.count()
    ).join(matches_df, ["report_id"])
    return staged_samples_df.join(enriched_df, "sample_id", "left").selectExpr(
        "sample_id",
        CONCENTRATION,
        "report_id",
        "buoy_id",
        f"offset_micros div {MICROS_PER_SECOND} AS offset_seconds",
        "distance_km",
        *BUOY_CONDITIONS,
    )
