"""Enrich streaming buoy observations with the satellite pixel covering them, regardless of arrival order.

A stream-stream join cannot retract a row when a correction or a new tile version arrives. The feeds are therefore
unioned into one stream, and each batch recomputes the observations that it corrects or that its tiles cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.functions.times import utc_date
from driftline.operators.latest import latest_per_key, filter_newer_than_stored
from driftline.operators.lookup import LookupTable
from driftline.runtime import checkpoint_dataframe
from driftline.schemas import (
    POSITION_COLUMNS,
    TABLES,
    schema_to_ddl,
    double_columns_ddl,
)
from driftline.sources import buoys, satellite
from driftline.sources.buoys import OBSERVATION_KEY, REPORT_ORDER
from driftline.sources.fusion import PIXEL_CONDITIONS
from driftline.sources.incremental import IncrementalStore, TableSpec, TableWriter
from driftline.sources.satellite import TILE_VERSION_ORDER, TILE_KEY

_PIXEL_KEY = ["obs_date", "pixel_row", "pixel_col"]
_TILE_CORNER_KEY = ["obs_date", "corner_lat", "corner_lon"]
_REPORT_COLUMNS = [
    *OBSERVATION_KEY,
    *REPORT_ORDER,
    "sea_surface_temperature",
    *_PIXEL_KEY,
]
_PIXEL_COLUMNS = ["tile_id", *PIXEL_CONDITIONS, "ocean_current_velocity"]


def union_feeds(reports_df: DataFrame, tiles_df: DataFrame) -> DataFrame:
    """Union buoy reports and satellite tiles into one stream or batch, with a ``report`` or ``tile`` struct per row."""
    report_structs_df = reports_df.select(F.struct("*").alias("report"))
    return report_structs_df.unionByName(
        tiles_df.select(F.struct("*").alias("tile")), allowMissingColumns=True
    )


def _with_pixel_index(df: DataFrame) -> DataFrame:
    """Add the row and column index of the pixel containing each position. South and west edges are inclusive."""
    index_axes = zip(("pixel_row", "pixel_col"), POSITION_COLUMNS, strict=True)
    return df.withColumns(
        {
            name: F.expr(f"floor({axis} / {satellite.PIXEL_DEGREES}D)")
            for name, axis in index_axes
        }
    )


def _with_tile_corner(tiles_df: DataFrame) -> DataFrame:
    return tiles_df.selectExpr(
        "*", "bigint(south_lat) AS corner_lat", "pmod(west_lon, 360L) AS corner_lon"
    )


def _with_candidate_tile_corners(observations_df: DataFrame) -> DataFrame:
    """Explode each observation into one row per south-west corner of a tile that could cover its pixel."""
    pixels_per_degree = round(1 / satellite.PIXEL_DEGREES)
    tile_degrees = round(satellite.PIXELS_PER_SIDE * satellite.PIXEL_DEGREES)
    return observations_df.selectExpr(
        "*", f"explode(sequence(0, {tile_degrees**2 - 1})) AS step"
    ).selectExpr(
        *observations_df.columns,
        f"floor(pixel_row / {pixels_per_degree}) - step div {tile_degrees} AS corner_lat",
        f"pmod(floor(pixel_col / {pixels_per_degree}) - step % {tile_degrees}, 360) AS corner_lon",
    )


class FusedObservationsStore(IncrementalStore):
    """Stores the latest report per buoy and time with the latest pixel covering it. Expects input from ``union_feeds``."""

    TABLES = {
        "tiles": TableSpec(schema_to_ddl(TABLES["satellite_tiles"]), TILE_KEY),
        "fused": TableSpec(
            f"""buoy_id bigint, observed_at timestamp, received_at timestamp, report_id bigint,
                sea_surface_temperature double, obs_date date, pixel_row bigint, pixel_col bigint,
                tile_id bigint, {double_columns_ddl(*_PIXEL_COLUMNS[1:])}""",
            OBSERVATION_KEY,
        ),
    }

    def merge(self, batch_df: DataFrame, write: TableWriter) -> None:
        reports_df, tiles_df = (
            batch_df.filter(f"{feed} IS NOT NULL").select(f"{feed}.*")
            for feed in ("report", "tile")
        )
        stored_tiles_df = self.read_matching("tiles", tiles_df, TILE_KEY)
        new_tiles_df = write(
            "tiles",
            filter_newer_than_stored(
                satellite.latest_tiles(tiles_df),
                stored_tiles_df,
                TILE_KEY,
                TILE_VERSION_ORDER,
            ),
        )

        observations_df = buoys.latest_reports(reports_df, ["sea_surface_temperature"])
        latest_df = _with_pixel_index(
            observations_df.withColumn("obs_date", utc_date("observed_at"))
        )
        stored_reports_df = self.read_matching("fused", latest_df, OBSERVATION_KEY)
        new_reports_df = filter_newer_than_stored(
            latest_df.select(_REPORT_COLUMNS),
            stored_reports_df,
            OBSERVATION_KEY,
            REPORT_ORDER,
        )
        same_day_reports_df = self.read_matching(
            "fused", new_tiles_df, ["obs_date"]
        ).select(_REPORT_COLUMNS)
        corner_lookup = LookupTable.measured(
            _with_tile_corner(new_tiles_df).select(_TILE_CORNER_KEY)
        )
        covered_df = (
            corner_lookup.join(
                _with_candidate_tile_corners(same_day_reports_df),
                _TILE_CORNER_KEY,
                "left_semi",
            )
            .select(_REPORT_COLUMNS)
            .distinct()
        )
        affected_df = checkpoint_dataframe(
            covered_df.join(
                new_reports_df, list(OBSERVATION_KEY), "left_anti"
            ).unionByName(new_reports_df)
        )
        write(
            "fused",
            self._pixels_above(affected_df, new_tiles_df).join(
                affected_df, _PIXEL_KEY, "left"
            ),
        )

    def _pixels_above(
        self, observations_df: DataFrame, new_tiles_df: DataFrame
    ) -> LookupTable:
        """Look up the observations' measured pixels in stored and new tiles, resolving overlaps by highest ``tile_id``."""
        unchanged_tiles_df = self.read_matching(
            "tiles", observations_df, ["obs_date"]
        ).join(new_tiles_df, list(TILE_KEY), "left_anti")
        corner_lookup = LookupTable.measured(
            _with_candidate_tile_corners(observations_df)
            .select(_TILE_CORNER_KEY)
            .distinct()
        )
        covering_tiles_df = corner_lookup.join(
            _with_tile_corner(unchanged_tiles_df.unionByName(new_tiles_df)),
            _TILE_CORNER_KEY,
            "left_semi",
        )
        pixels_df = _with_pixel_index(
            satellite.measured_pixels(satellite.unpack_tiles(covering_tiles_df))
        )
        pixel_values_df = pixels_df.withColumn(
            "ocean_current_velocity", buoys.current_speed()
        ).select(*_PIXEL_KEY, *_PIXEL_COLUMNS)
        matched_pixels_df = pixel_values_df.join(
            observations_df.select(_PIXEL_KEY).distinct(), _PIXEL_KEY, "left_semi"
        )
        return LookupTable.measured(
            latest_per_key(matched_pixels_df, _PIXEL_KEY, ["tile_id"])
        )

    def fused(self) -> DataFrame:
        return self.read("fused").select(
            *OBSERVATION_KEY, "report_id", "sea_surface_temperature", *_PIXEL_COLUMNS
        )
