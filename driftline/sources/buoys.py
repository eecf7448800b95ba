"""Parse, validate and deduplicate buoy telemetry from the live feed and the logger archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from driftline.errors import SchemaMismatchError
from driftline.functions.geo import normalize_longitude
from driftline.functions.parsing import evaluate_once
from driftline.functions.times import parse_timestamp
from driftline.operators.latest import latest_per_key
from driftline.schemas import BUOY_MEASURES, POSITION_COLUMNS, TABLES
from driftline.sources.tables import required_input

MISSING_SENTINEL = -999
OBSERVATION_KEY = ("buoy_id", "observed_at")
REPORT_ORDER = ("received_at", "report_id")
CURRENT_VECTOR = ("current_east", "current_north")
OBSERVATION_VALUE_COLUMNS = (*POSITION_COLUMNS, *BUOY_MEASURES)

_DEGREES_PATTERN = r"(?:\d++(?:\.\d*+)?|\.\d++)"
_REJECTION_REASON_SQL = """
    CASE WHEN observed_at IS NULL THEN 'bad_time'
         WHEN (latitude BETWEEN -90 AND 90) IS NOT TRUE THEN 'bad_latitude'
         WHEN (longitude BETWEEN -180 AND 360) IS NOT TRUE THEN 'bad_longitude' END
"""


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header with the ``buoy_reports`` columns in any order. Timestamps default to UTC.

    Adds ``file_name`` and ``malformed_line``, which holds the raw text of any line that does not match the schema.
    """
    expected_types = {field.name: field.dataType for field in TABLES["buoy_reports"]}
    reader = spark.read.options(
        header="true", recursiveFileLookup="true", timeZone="UTC"
    )
    with required_input(path):
        header = reader.csv(path).columns
    if missing_columns := [name for name in expected_types if name not in header]:
        raise SchemaMismatchError(
            f"Input {path} does not fit: its header lacks {', '.join(missing_columns)}"
        )
    schema = StructType(
        [
            StructField(name, expected_types.get(name, StringType()))
            for name in (*header, "malformed_line")
        ]
    )
    reports_df = reader.schema(schema).csv(
        path, enforceSchema=False, columnNameOfCorruptRecord="malformed_line"
    )
    return reports_df.selectExpr(
        *expected_types, "_metadata.file_path AS file_name", "malformed_line"
    )


def current_speed() -> Column:
    """Return the magnitude of (``current_east``, ``current_north``), or null if either component is null."""
    return F.hypot(*CURRENT_VECTOR)


def rejected_observations(df: DataFrame) -> DataFrame:
    """Return reports or standardised records with an invalid timestamp or position, with a rejection ``reason``."""
    return df.withColumn("reason", F.expr(_REJECTION_REASON_SQL)).filter(
        "reason IS NOT NULL"
    )


def _clean_observations(df: DataFrame) -> DataFrame:
    cleaned_measures = {
        name: F.expr(
            f"if(abs({name}) < double('inf') AND {name} != {MISSING_SENTINEL}, {name}, NULL)"
        )
        for name in BUOY_MEASURES
    }
    valid_df = df.filter(
        "observed_at IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 360"
    )
    return valid_df.withColumns(
        {"longitude": normalize_longitude("longitude"), **cleaned_measures}
    )


def latest_reports(
    reports_df: DataFrame, measures: Sequence[str] = BUOY_MEASURES
) -> DataFrame:
    """Clean and deduplicate reports, keeping the entire last-received row per buoy and observation time.

    Spark cannot prune columns through the deduplication, so ``measures`` limits which are read and shuffled.
    """
    projected_df = _clean_observations(reports_df).select(
        *OBSERVATION_KEY, "report_id", *POSITION_COLUMNS, *measures, "received_at"
    )
    return latest_per_key(projected_df, OBSERVATION_KEY, REPORT_ORDER)


def _normalise_text(column_name: str) -> Column:
    """Trim the column and uppercase the timestamp markers (T, Z) and hemisphere letters (N, S, E, W)."""
    return F.translate(F.trim(column_name), "tznsew", "TZNSEW")


def _parse_timestamp(text: Column) -> Column:
    """Parse ISO 8601 with a time zone, or a UTC timestamp formatted as ``yyyy-MM-dd HH:mm`` or ``yyyyMMddHHmm``."""
    text = F.regexp_replace(text, r"\A(\d{4}-\d\d-\d\d) (\d\d:\d\d)\z", "$1T$2:00Z")
    return parse_timestamp(
        F.regexp_replace(
            text, r"\A(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3T$4:$5:00Z"
        )
    )


def _with_parsed_coordinate(
    df: DataFrame, column_name: str, positive_suffix: str, negative_suffix: str
) -> DataFrame:
    """Parse a coordinate from signed decimal degrees, or unsigned degrees with optional minutes and a hemisphere suffix."""
    pattern = rf"\A([+-]?{_DEGREES_PATTERN})(?:°({_DEGREES_PATTERN})')?(?: ?([{positive_suffix}{negative_suffix}]))?\z"
    text = _normalise_text(f"{column_name}_text")
    groups = {
        name: F.regexp_extract(text, pattern, i)
        for i, name in enumerate(("whole", "minutes", "letter"), start=1)
    }
    well_formed_sql = """if(letter = '', minutes = '', left(whole, 1) NOT IN ('+', '-'))
                     AND (minutes = '' OR (try_cast(minutes AS double) < 60 AND NOT contains(whole, '.')))"""
    degrees_sql = (
        "try_cast(whole AS double) + coalesce(try_cast(minutes AS double), 0) / 60"
    )
    coordinate = F.expr(
        f"if({well_formed_sql}, ({degrees_sql}) * if(letter = '{negative_suffix}', -1, 1) + 0D, NULL)"
    )
    return (
        df.withColumns(groups)
        .withColumn(column_name, evaluate_once(coordinate))
        .drop(*groups)
    )


def standardise_archive(archive_df: DataFrame) -> DataFrame:
    """Add parsed ``observed_at``, ``latitude`` and ``longitude`` columns (null if invalid) and an ``is_valid`` flag."""
    timestamped_df = archive_df.withColumn(
        "observed_at", evaluate_once(_parse_timestamp(_normalise_text("time_text")))
    )
    parsed_df = _with_parsed_coordinate(
        _with_parsed_coordinate(timestamped_df, "latitude", "N", "S"),
        "longitude",
        "E",
        "W",
    )
    standardised_df = parsed_df.withColumns(
        {
            "latitude": F.expr("if(latitude BETWEEN -90 AND 90, latitude, NULL)"),
            "longitude": F.when(
                F.expr("longitude BETWEEN -180 AND 360"),
                normalize_longitude("longitude"),
            ),
        }
    )
    return standardised_df.withColumn(
        "is_valid", F.expr(_REJECTION_REASON_SQL).isNull()
    )


def deduplicate_archive(standardised_df: DataFrame) -> DataFrame:
    """Clean standardised records and keep the row with the highest ``record_id`` per buoy and observation time."""
    cleaned_df = _clean_observations(standardised_df).select(
        *OBSERVATION_KEY, "record_id", *OBSERVATION_VALUE_COLUMNS
    )
    return latest_per_key(cleaned_df, OBSERVATION_KEY, ["record_id"]).drop("record_id")


def merge_history(standardised_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Return one cleaned row per buoy and observation time, preferring the live feed over the archive."""
    live_df = latest_reports(reports_df).select(
        *OBSERVATION_KEY, *OBSERVATION_VALUE_COLUMNS
    )
    archive_df = deduplicate_archive(standardised_df).withColumn(
        "is_live", F.lit(False)
    )
    combined_df = live_df.withColumn("is_live", F.lit(True)).unionByName(archive_df)
    return latest_per_key(combined_df, OBSERVATION_KEY, ["is_live"]).drop("is_live")
