"""Shared helpers for the corpus operators: document keys and utilities for adding columns to documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from driftline.operators.lookup import LookupTable

# Bytes of text that a vectorised step processes at a time. Bounds task memory regardless of Spark's batch size.
SLICE_BYTES = 8 * 2**20


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Return a non-null ``key`` that distinguishes documents sharing an id and sorts by id, nulls last."""
    return F.expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(coalesce(text, '')) AS digest)"
    ).alias("key")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to the given fold. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once where Spark would re-evaluate it for each array element."""
    return F.transform(F.array(value), body)[0]


def join_by_document_key(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Pack each row of ``docs`` into a ``doc`` struct and left join ``annotations`` on ``key``.

    The annotations are computed once and their size is measured. If they are small, the texts are not shuffled.
    """
    return LookupTable.measured(annotations).join(
        docs.select(document_key(), F.struct("*").alias("doc")), ["key"], "left"
    )


def unpack_document(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``doc`` struct into top-level columns, adding or replacing those given in ``extra_cols``."""
    doc_cols = {
        name.lower(): F.col("doc")[name].alias(name)
        for name in df.schema["doc"].dataType.names
    }
    return df.select(
        *(
            doc_cols | {name: column.alias(name) for name, column in extra_cols.items()}
        ).values()
    )


def with_text_metrics(
    docs: DataFrame, metrics_fn: Callable[[bytes], tuple], schema_ddl: str
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, computed by ``metrics_fn`` from each text's UTF-8 bytes."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.array([metrics_fn(text.as_py()) for text in texts], arrow_type)

    # Mark the UDF nondeterministic so that Spark does not inline and re-evaluate it in each downstream filter.
    with_struct = docs.withColumn(
        schema.names[0],
        compute_metrics.asNondeterministic()(text_or_empty().cast("binary")),
    )
    return with_struct.withColumns(
        {name: F.col(schema.names[0])[name] for name in schema.names}
    )


def slices_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Split rows of the given sizes into slices that exceed ``SLICE_BYTES`` by at most one row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(sizes)]):
        yield slice(start, stop)
        # Arrow would otherwise retain the slice's memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


def text_slices(texts: pa.Array, weight: int = 1) -> Iterator[slice]:
    """Split texts into size-bounded slices. ``weight`` multiplies the byte counts for memory-intensive steps."""
    return slices_by_size(weight * (pc.binary_length(texts).to_numpy() + np.int64(1)))


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array that has no nulls."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, content = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the zero-copy inverse of ``to_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
