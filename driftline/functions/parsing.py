"""Strict JSON parsing and small static lookups."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def evaluate_once(col: Column) -> Column:
    """Wrap ``col`` in a single-row generator so downstream filters reuse its value instead of recomputing it."""
    return F.explode(F.array(col))


def is_json_object(col_name: str) -> Column:
    """Check that the text is exactly one complete JSON object.

    ``from_json`` alone returns partial results for truncated input and ignores trailing content. To detect both,
    the text is wrapped in an array with a sentinel appended, which must parse as the second and last element.
    The sentinel contains the text's own hash, so the text cannot spoof it.
    """
    json_array = F.concat(
        F.lit("["),
        col_name,
        F.lit(',{"end_of_text":'),
        F.xxhash64(col_name),
        F.lit("}]"),
    )
    sentinels = F.from_json(
        json_array, "array<struct<end_of_text: string>>", _STRICT_JSON_OPTIONS
    )["end_of_text"]
    sentinel_matches = F.slice(sentinels, 2, 2) == F.array(
        F.xxhash64(col_name).cast("string")
    )
    return (F.col(col_name).rlike(r"\A\s*+\{") & sentinel_matches).eqNullSafe(True)


def blank_string_values(col_name: str) -> Column:
    """Replace JSON string values (not keys) with empty strings so they cannot be parsed as numbers or objects."""
    return F.regexp_replace(
        col_name,
        rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}(?=\s*+:))*+){_JSON_STRING_PATTERN}',
        '$1""',
    )


def parse_json(text: Column | str, schema: StructType | str) -> Column:
    """Parse a JSON object using ``schema``; fields with a mismatched type become null."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def json_number(variant: Column | str) -> Column:
    """Cast a variant to double if it is a JSON number; anything else, including strings like ``"1.5"``, is null."""
    return F.to_json(variant).try_cast("double")


def to_json_with_nulls(col: Column) -> Column:
    """Serialise a struct to JSON, including null fields."""
    return F.to_json(col, {"ignoreNullFields": "false"})


def lookup_value(
    col_name: str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up the column's value in a small static mapping, falling back to ``default``."""
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.coalesce(F.try_element_at(lookup_map, col_name), F.lit(default))
