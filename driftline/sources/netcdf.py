"""Read satellite granules in the classic NetCDF formats (CDF-1 and CDF-2), following the CF conventions.

Spark lists the files and distributes them across tasks. Each task parses the file header and creates numpy views of
the arrays, then applies scale and offset, masks missing values and assigns dates, one time step at a time.
"""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterator
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from driftline.functions.geo import normalize_longitude
from driftline.operators.latest import latest_per_key
from driftline.operators.lookup import LookupTable
from driftline.schemas import PIXEL_MEASURES, POSITION_COLUMNS
from driftline.sources.satellite import has_measure
from driftline.sources.tables import read_binary_files

# Accepted NetCDF variable names for each column; these vary by product.
VARIABLE_NAMES = {
    "time": ("time",),
    "latitude": ("latitude", "lat"),
    "longitude": ("longitude", "lon"),
    "current_east": ("current_east", "uo"),
    "current_north": ("current_north", "vo"),
    "chlorophyll_concentration": ("chlorophyll_concentration", "CHL", "chlor_a"),
    "wave_height": ("wave_height", "VHM0", "swh"),
}

# Map NetCDF type codes to numpy dtypes, and CF time units to seconds.
_DTYPES = {1: "i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
_SECONDS_PER_UNIT = {"seconds": 1, "minutes": 60, "hours": 3_600, "days": 86_400}

_FILE_COLUMNS = ("granule_id", "file_name", "produced_at")
_PIXEL_COLUMNS = ("unix_day", *POSITION_COLUMNS, *PIXEL_MEASURES)
_DECODED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_PIXEL_COLUMNS, pa.float64()),
        "is_file": pa.bool_(),
        "reason": pa.string(),
    }
)


class _Variable(NamedTuple):
    dimensions: tuple[int, ...]
    attributes: dict[str, Any]
    values: np.ndarray


class _HeaderReader(io.BytesIO):
    """Reader for the big-endian, four-byte-aligned fields of a NetCDF header."""

    def take(self, size: int) -> bytes:
        data = self.read(size + -size % 4)
        if len(data) < size:
            raise ValueError("the header is cut off")
        return data[:size]

    def number(self, size: int = 4) -> int:
        return int.from_bytes(self.take(size), "big")

    def names(self) -> Iterator[str]:
        """Iterate over the entry names of a header list. The caller must consume the rest of each entry."""
        self.number()
        return (self.take(self.number()).decode() for _ in range(self.number()))

    def attribute(self) -> str | np.ndarray:
        dtype = np.dtype(_DTYPES[self.number()])
        data = self.take(self.number() * dtype.itemsize)
        return (
            data.decode(errors="replace").rstrip("\0")
            if dtype.kind == "S"
            else np.frombuffer(data, dtype)
        )


def _parse_variables(content: bytes) -> dict[str, _Variable]:
    header = _HeaderReader(content)
    magic = header.take(4)
    if magic not in (b"CDF\x01", b"CDF\x02"):
        raise ValueError("not a classic NetCDF file")
    record_count = header.number()
    dimension_lengths = [header.number() for _ in header.names()]
    for _ in header.names():
        header.attribute()

    declarations, record_sizes = [], {}
    for name in header.names():
        dimensions = tuple(header.number() for _ in range(header.number()))
        attributes = {key: header.attribute() for key in header.names()}
        dtype = np.dtype(_DTYPES[header.number()])
        size = header.number()
        offset = header.number(4 * magic[3])
        declarations.append((name, dimensions, attributes, dtype, offset))
        if dimensions and dimension_lengths[dimensions[0]] == 0:
            record_sizes[name] = size

    variables = {}
    for name, dimensions, attributes, dtype, offset in declarations:
        shape = [
            dimension_lengths[dimension] or record_count for dimension in dimensions
        ]
        strides = [
            dtype.itemsize * math.prod(shape[axis + 1 :]) for axis in range(len(shape))
        ]
        if name in record_sizes and len(record_sizes) > 1:
            # Variables along the unlimited dimension are interleaved record by record.
            strides[0] = sum(record_sizes.values())
        variables[name] = _Variable(
            dimensions, attributes, np.ndarray(shape, dtype, content, offset, strides)
        )
    return variables


def _unpack_values(packed: np.ndarray, attributes: dict[str, Any]) -> np.ndarray:
    missing_mask = np.isin(
        packed,
        [*attributes.get("_FillValue", []), *attributes.get("missing_value", [])],
    )
    values = packed.astype(np.float64) * attributes.get(
        "scale_factor", 1.0
    ) + attributes.get("add_offset", 0.0)
    return np.where(missing_mask, np.nan, values).ravel()


def _to_unix_days(time: _Variable) -> np.ndarray:
    units = re.fullmatch(
        rf"({'|'.join(_SECONDS_PER_UNIT)}) since (.+)", time.attributes.get("units", "")
    )
    if not units:
        raise ValueError("the time axis has no usable units")
    seconds = (
        pd.Timestamp(units[2]).timestamp()
        + _unpack_values(time.values, time.attributes) * _SECONDS_PER_UNIT[units[1]]
    )
    if not np.isfinite(seconds).all():
        raise ValueError("a time is missing")
    return seconds // _SECONDS_PER_UNIT["days"]


def _find_surface_level(
    dimension: int, num_levels: int, variables: dict[str, _Variable]
) -> int:
    """Return the index of the vertical level whose coordinate is closest to 0."""
    coordinates = [
        variable
        for variable in variables.values()
        if variable.dimensions == (dimension,)
    ]
    if not coordinates and num_levels != 1:
        raise ValueError("a measure has levels without coordinates")
    return (
        np.nanargmin(
            np.abs(_unpack_values(coordinates[0].values, coordinates[0].attributes))
        )
        if coordinates
        else 0
    )


def _extract_surface_values(
    measure: _Variable, time: _Variable, variables: dict[str, _Variable]
) -> np.ndarray:
    """Return a measure's packed values at the sea surface, with one row per time step."""
    surface_index = tuple(
        (
            slice(None)
            if dimension in time.dimensions
            else _find_surface_level(dimension, num_levels, variables)
        )
        for dimension, num_levels in zip(measure.dimensions[:-2], measure.values.shape)
    )
    return measure.values[surface_index].reshape(
        time.values.size, math.prod(measure.values.shape[-2:])
    )


def _iter_time_steps(content: bytes) -> Iterator[dict[str, np.ndarray]]:
    """Validate a granule's layout eagerly and return a lazy iterator of pixel columns per time step."""
    variables = _parse_variables(content)
    column_vars = {
        column: variables[name]
        for column, names in VARIABLE_NAMES.items()
        for name in names
        if name in variables
    }
    if not {"time", *POSITION_COLUMNS} < column_vars.keys():
        raise ValueError("it needs time, latitude, longitude and at least one measure")
    time, latitude, longitude = (
        column_vars.pop(axis) for axis in ("time", *POSITION_COLUMNS)
    )
    days = _to_unix_days(time)
    lon, lat = np.meshgrid(
        *(
            _unpack_values(axis.values, axis.attributes)
            for axis in (longitude, latitude)
        )
    )
    if not ((np.abs(lat) <= 90) & (lon >= -180) & (lon <= 360)).all():
        raise ValueError("a position is impossible")
    for name, measure in column_vars.items():
        if measure.dimensions[-2:] != latitude.dimensions + longitude.dimensions:
            raise ValueError(f"{name} is not laid out by latitude, then longitude")
    surface_values = {
        name: _extract_surface_values(measure, time, variables)
        for name, measure in column_vars.items()
    }
    return (
        {
            "unix_day": np.full(lat.size, day),
            "latitude": lat.ravel(),
            "longitude": lon.ravel(),
        }
        | {
            name: _unpack_values(
                surface_values[name][step], column_vars[name].attributes
            )
            for name in column_vars
        }
        for step, day in enumerate(days)
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_row in (
        batch.slice(row_index, 1)
        for batch in batches
        for row_index in range(len(batch))
    ):
        try:
            chunks = chain(
                [{"is_file": [True]}],
                _iter_time_steps(file_row["content"][0].as_py() or b""),
            )
        except (ValueError, TypeError, LookupError, OverflowError) as error:
            chunks = [
                {"is_file": [True], "reason": [f"{type(error).__name__}: {error}"]}
            ]
        for chunk in chunks:
            num_rows = max(map(len, chunk.values()))
            file_columns = {
                name: pa.repeat(file_row[name][0], num_rows) for name in _FILE_COLUMNS
            }
            null_columns = {
                field.name: pa.nulls(num_rows, field.type) for field in _DECODED_SCHEMA
            }
            yield pa.record_batch(
                file_columns
                | null_columns
                | {name: pa.array(chunk[name], from_pandas=True) for name in chunk}
            )


def read_granule_files(spark: SparkSession, path: str) -> DataFrame:
    """All files under ``path``, whatever their names end in, in the form of the table ``satellite_granules``."""
    return read_binary_files(spark, path).selectExpr(
        "xxhash64(path) AS granule_id",
        "path AS file_name",
        "content",
        "modificationTime AS produced_at",
    )


def decode_granules(granules_df: DataFrame) -> DataFrame:
    """Return one row per measured pixel, plus one ``is_file`` row per granule with a ``reason`` if it is invalid."""
    files_df = granules_df.select(*_FILE_COLUMNS, "content")
    decoded_df = files_df.mapInArrow(
        _decode_batches,
        StructType(
            [*files_df.drop("content").schema, *from_arrow_schema(_DECODED_SCHEMA)]
        ),
    )
    return decoded_df.where(has_measure() | F.col("is_file"))


def latest_pixels(decoded_df: DataFrame) -> DataFrame:
    """Return the pixels of the latest valid version of each file name, breaking ties by highest ``granule_id``."""
    valid_files_df = decoded_df.where("is_file AND reason IS NULL").select(
        *_FILE_COLUMNS
    )
    latest_granules = LookupTable.measured(
        latest_per_key(
            valid_files_df, ["file_name"], ["produced_at", "granule_id"]
        ).select("granule_id")
    )
    return latest_granules.join(
        decoded_df.where("is_file IS NULL"), ["granule_id"], "left_semi"
    ).select(
        "granule_id",
        F.date_from_unix_date(F.col("unix_day").try_cast("int")).alias("obs_date"),
        "latitude",
        normalize_longitude("longitude").alias("longitude"),
        *PIXEL_MEASURES,
    )


def rejected_granules(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid granules with their rejection ``reason``."""
    return decoded_df.where("reason IS NOT NULL").select(*_FILE_COLUMNS, "reason")
