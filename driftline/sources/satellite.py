"""Gridded satellite products: daily 2-degree tiles of 8 x 8 packed pixels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.geo import normalize_longitude
from driftline.operators.latest import latest_per_key
from driftline.schemas import PIXEL_MEASURES, POSITION_COLUMNS

# Layout and packing of a tile.
PIXELS_PER_SIDE = 8
PIXEL_DEGREES = 0.25
PACKED_PER_UNIT = 1000
MISSING_SENTINEL = -32768

TILE_KEY = ("obs_date", "south_lat", "west_lon")
TILE_VERSION_ORDER = ("produced_at", "tile_id")


def latest_tiles(tiles_df: DataFrame) -> DataFrame:
    """Return the latest version of each tile for each day."""
    return latest_per_key(tiles_df, TILE_KEY, TILE_VERSION_ORDER)


def unpack_tiles(tiles_df: DataFrame) -> DataFrame:
    """Explode each tile into 64 pixels, including empty ones, with ``pixel_no``, centre position and decoded measures."""
    pixels_df = tiles_df.withColumn(
        "pixel_no", F.expr(f"explode(sequence(0, {PIXELS_PER_SIDE**2 - 1}))")
    )
    unpacked_df = pixels_df.withColumns(
        {
            "latitude": F.expr(
                f"south_lat + {PIXEL_DEGREES}D * (pixel_no div {PIXELS_PER_SIDE} + 0.5D)"
            ),
            "longitude": F.expr(
                f"west_lon + {PIXEL_DEGREES}D * (pixel_no % {PIXELS_PER_SIDE} + 0.5D)"
            ),
            **{
                name: F.expr(
                    f"nullif(get({name}, pixel_no), {MISSING_SENTINEL}) / {PACKED_PER_UNIT}D"
                )
                for name in PIXEL_MEASURES
            },
        }
    )
    return unpacked_df.withColumn("longitude", normalize_longitude("longitude"))


def empty_tiles(tiles_df: DataFrame) -> DataFrame:
    """Return tile versions that have no measures, tagged with a ``reason``. They still supersede older versions."""
    has_measure_sql = " OR ".join(
        f"exists(slice({name}, 1, {PIXELS_PER_SIDE**2}), packed -> packed != {MISSING_SENTINEL})"
        for name in PIXEL_MEASURES
    )
    return tiles_df.filter(f"({has_measure_sql}) IS NOT TRUE").withColumn(
        "reason", F.lit("no_measures")
    )


def has_measure() -> Column:
    """Return a predicate that is true for pixels with at least one non-null measure."""
    return F.coalesce(*PIXEL_MEASURES).isNotNull()


def measured_pixels(unpacked_df: DataFrame) -> DataFrame:
    """Filter unpacked pixels to those with at least one measure."""
    return unpacked_df.filter(has_measure()).select(
        "tile_id", "pixel_no", "obs_date", *POSITION_COLUMNS, *PIXEL_MEASURES
    )


def latest_pixels(tiles_df: DataFrame) -> DataFrame:
    """Return the measured pixels of the latest tile versions. Deduplicates first so that only packed tiles are shuffled."""
    return measured_pixels(unpack_tiles(latest_tiles(tiles_df)))
