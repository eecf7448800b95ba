"""Read and validate expedition samples, each delivered as one GeoJSON feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.geo import normalize_longitude
from driftline.functions.parsing import (
    evaluate_once,
    is_json_object,
    json_number,
    parse_json,
)
from driftline.functions.times import parse_timestamp
from driftline.schemas import CONCENTRATION, POSITION_COLUMNS
from driftline.sources.tables import required_input

FEATURE_SCHEMA = """
    geometry struct<type: string, coordinates: variant>,
    properties struct<sampled_at: string, concentration: double, notes: string>
"""
SAMPLE_COLUMNS = (
    "sample_id",
    "expedition_id",
    "sampled_at",
    *POSITION_COLUMNS,
    CONCENTRATION,
)

_REJECTION_REASON_SQL = f"""
    CASE WHEN NOT readable THEN 'unreadable'
         WHEN (longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90) IS NOT TRUE THEN 'bad_geometry'
         WHEN sampled_at IS NULL THEN 'bad_time'
         WHEN ({CONCENTRATION} >= 0 AND {CONCENTRATION} < double('inf')) IS NOT TRUE THEN 'bad_concentration' END
"""


def read_feature_files(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON files, one per expedition, into the ``trawl_samples`` schema.

    IDs are hashes of the file path and, for samples, the feature index. A FeatureCollection yields one row per
    feature. Any other file is treated as a single feature, so malformed files are rejected during parsing.
    """
    with required_input(path):
        text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    feature_array = F.when(
        is_json_object("value"),
        parse_json("value", "features array<string>")["features"],
    )
    features = F.posexplode(F.coalesce(feature_array, F.array("value"))).alias(
        "position", "feature_json"
    )
    return text_df.select(
        "_metadata.file_path", "_metadata.file_modification_time", features
    ).selectExpr(
        "xxhash64(file_path, position) AS sample_id",
        "xxhash64(file_path) AS expedition_id",
        "feature_json",
        "file_modification_time AS received_at",
    )


def _extract_coordinate(index: int) -> Column:
    """Extract the coordinate at ``index`` from a Point or from the first vertex of a LineString."""
    coordinate_sql = f"""
        CASE feature.geometry.type
            WHEN 'Point' THEN try_variant_get(feature.geometry.coordinates, '$[{index}]')
            WHEN 'LineString' THEN try_variant_get(feature.geometry.coordinates, '$[0][{index}]') END
    """
    return json_number(F.expr(coordinate_sql))


def parse_features(samples_df: DataFrame) -> DataFrame:
    """Parse each feature into typed columns and add a rejection ``reason``, which is null for valid rows."""
    feature = F.when(
        is_json_object("feature_json"), parse_json("feature_json", FEATURE_SCHEMA)
    )
    parsed_fields = F.struct(
        F.col("feature").isNotNull().alias("readable"),
        parse_timestamp(F.col("feature.properties.sampled_at")).alias("sampled_at"),
        _extract_coordinate(1).alias("latitude"),
        _extract_coordinate(0).alias("longitude"),
        F.col("feature.properties.concentration").alias(CONCENTRATION),
        F.col("feature.properties.notes").alias("notes"),
    )
    parsed_df = samples_df.withColumn("feature", evaluate_once(feature)).withColumn(
        "parsed", evaluate_once(parsed_fields)
    )
    validated_df = parsed_df.select(*samples_df.columns, "parsed.*").withColumn(
        "reason", F.expr(_REJECTION_REASON_SQL)
    )
    return validated_df.withColumn("longitude", normalize_longitude("longitude")).drop(
        "readable"
    )


def accepted_samples(parsed_df: DataFrame, *, with_notes: bool = False) -> DataFrame:
    """Return deduplicated valid samples. Notes can be long, so they are excluded from the shuffle unless requested."""
    columns = (*SAMPLE_COLUMNS, "notes") if with_notes else SAMPLE_COLUMNS
    return parsed_df.filter("reason IS NULL").select(*columns).distinct()


def rejected_features(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected features with their raw JSON and rejection ``reason``."""
    rejected_df = parsed_df.filter("reason IS NOT NULL")
    return rejected_df.select(
        "sample_id", "expedition_id", "feature_json", "received_at", "reason"
    )
