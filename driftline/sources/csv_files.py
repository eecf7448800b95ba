"""Readers, writers and line-level validation for the twelve-column readings CSV format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from driftline.errors import SchemaMismatchError
from driftline.functions.numbers import replace_nan_with_null
from driftline.functions.parsing import evaluate_once
from driftline.functions.times import parse_date
from driftline.runtime import stage_to_parquet
from driftline.schemas import (
    CSV_READINGS_SCHEMA,
    FILE_COLUMN_NAMES,
    READING_NUMERIC_COLUMNS,
)
from driftline.sources.tables import read_table, required_input

FIELD_COUNT = len(CSV_READINGS_SCHEMA)
REJECTION_REASONS = ("field_count", "bad_date", "bad_number")

_HEADER_NAMES = [FILE_COLUMN_NAMES[name] for name in CSV_READINGS_SCHEMA.names]
_CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd"}
_PADDING_CHARS = " \t\r"
_PADDING_PATTERN = r"[ \t\r]*+"
_NUMBER_PATTERN = r"(?:NaN|[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?)"
_HEADER_PATTERN = rf"\A{_PADDING_PATTERN}(?i:date){_PADDING_PATTERN}(?:,|\z)"


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load CSV readings with the declared types. The shared header may include extra columns and use any order.

    A mismatched header or malformed value fails the job; use ``classify_lines`` for files that may be invalid.
    """
    with required_input(path):
        header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    expected_types = {
        name.lower(): field.dataType
        for name, field in zip(_HEADER_NAMES, CSV_READINGS_SCHEMA, strict=True)
    }
    if missing_columns := [
        name for name in _HEADER_NAMES if name.lower() not in map(str.lower, header)
    ]:
        raise SchemaMismatchError(
            f"Input {path} does not fit: its header lacks {', '.join(missing_columns)}"
        )
    schema = StructType(
        [
            StructField(name, expected_types.get(name.lower(), StringType()))
            for name in header
        ]
    )
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, enforceSchema="false", mode="FAILFAST"
    )
    return reader.csv(path).select(_HEADER_NAMES).toDF(*CSV_READINGS_SCHEMA.names)


def read_readings(spark: SparkSession, path: str, *, csv: bool = False) -> DataFrame:
    """Load readings from schema-validated Parquet, or from CSV if ``csv`` is set or the path ends in .csv."""
    if csv or path.lower().endswith(".csv"):
        return read_readings_csv(spark, path)
    return read_table(spark, path, CSV_READINGS_SCHEMA)


def write_readings_csv(readings_df: DataFrame, path: str) -> None:
    """Write CSV files with a header, full-precision numbers and empty fields for null or NaN."""
    output_df = replace_nan_with_null(readings_df, READING_NUMERIC_COLUMNS).select(
        CSV_READINGS_SCHEMA.names
    )
    output_df.toDF(*_HEADER_NAMES).write.options(**_CSV_OPTIONS).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as numbered lines with ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    Large files are read in splits. Lines are numbered within each split, then offset by the line count of the
    file's preceding splits. ``line_id`` is a hash of the file name, line number and text, so changed lines
    in an overwritten file get new IDs.
    """
    with required_input(path):
        text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = stage_to_parquet(
        text_df.selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        F.min("position").alias("first"), F.count("*").alias("lines")
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("lines")
    numbered_df = lines_df.join(
        splits_df.withColumn("earlier", line_offset), ["file_name", "split"]
    ).selectExpr(
        "file_name", "int(earlier + position - first + 1) AS line_no", "line_text"
    )
    return numbered_df.select(
        F.xxhash64("file_name", "line_no", "line_text").alias("line_id"), "*"
    )


def _trim_padding(text: Column) -> Column:
    return F.btrim(text, F.lit(_PADDING_CHARS))


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``status`` column: 'blank', 'header', the first match in ``REJECTION_REASONS``, or 'accepted'."""
    text = F.col("line_text")
    date_text = _trim_padding(F.substring_index(text, ",", 1))
    status = (
        F.when(text.isNull() | (_trim_padding(text) == ""), "blank")
        .when(text.rlike(_HEADER_PATTERN), "header")
        .when(
            ~text.rlike(rf"\A[^,]*+(?:,[^,]*+){{{FIELD_COUNT - 1}}}\z"), "field_count"
        )
        .when((date_text != "") & parse_date(date_text).isNull(), "bad_date")
        .when(
            ~text.rlike(
                rf"\A[^,]*+(?:,{_PADDING_PATTERN}{_NUMBER_PATTERN}?{_PADDING_PATTERN})*\z"
            ),
            "bad_number",
        )
        .otherwise("accepted")
    )
    return lines_df.withColumn("status", evaluate_once(status))


def accepted_readings(classified_df: DataFrame) -> DataFrame:
    """Parse accepted lines into typed columns, converting empty and 'NaN' fields to null."""
    fields_df = classified_df.filter("status = 'accepted'").withColumn(
        "fields", F.split("line_text", ",")
    )
    typed_columns = [
        _trim_padding(F.get("fields", i)).try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(CSV_READINGS_SCHEMA)
    ]
    return replace_nan_with_null(
        fields_df.select("line_id", "file_name", *typed_columns),
        READING_NUMERIC_COLUMNS,
    )


def rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with a rejection ``reason``."""
    return classified_df.filter(
        F.col("status").isin(*REJECTION_REASONS)
    ).withColumnRenamed("status", "reason")


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Summarise each file with counts of accepted lines, skipped lines and rejected lines by reason."""
    is_rejected = F.col("status").isin(*REJECTION_REASONS)
    return (
        classify_lines(lines_df)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.expr("count_if(status IN ('blank', 'header'))").alias("skipped_lines"),
            *[
                F.count_if(F.col("status") == status).alias(f"{status}_lines")
                for status in ("accepted", *REJECTION_REASONS)
            ],
            F.min(F.when(is_rejected, F.col("line_no"))).alias("first_bad_line"),
            F.expr("bool_or(line_no = 1 AND status = 'header')").alias("has_header"),
        )
    )


def infer_field_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest common type per file and field, and check its compatibility with the declared schema."""
    complete_lines_df = classify_lines(lines_df).filter(
        "status IN ('accepted', 'bad_date', 'bad_number')"
    )
    fields_df = complete_lines_df.select(
        "file_name", F.posexplode(F.split("line_text", ",")).alias("position", "field")
    )
    values_df = fields_df.select(
        "file_name",
        F.expr("position + 1").alias("field_no"),
        _trim_padding(F.col("field")).alias("value"),
    )
    value = F.col("value")
    narrowest_type = (
        F.when(value == "", None)
        .when(value.rlike(r"\A[+-]?\d{1,18}+\z"), "bigint")
        .when(value.rlike(rf"\A{_NUMBER_PATTERN}\z"), "double")
        .when(parse_date(value).isNotNull(), "date")
        .otherwise("string")
    )
    grouped_by_field = values_df.withColumn(
        "type", evaluate_once(narrowest_type)
    ).groupBy("file_name", "field_no")
    inferred_df = grouped_by_field.agg(
        F.expr("count(type) AS value_count"),
        F.expr("""CASE WHEN bool_and(type = 'bigint') THEN 'bigint'
                       WHEN bool_and(type IN ('bigint', 'double')) THEN 'double'
                       WHEN bool_and(type = 'date') THEN 'date'
                       ELSE 'string' END AS inferred_type"""),
    )
    return inferred_df.withColumn(
        "fits_schema",
        F.expr(
            "value_count = 0 OR if(field_no = 1, inferred_type = 'date', inferred_type IN ('bigint', 'double'))"
        ),
    )
