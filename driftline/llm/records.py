"""Read and write token ids as length-delimited binary records, with a separate offset index for random access.

A dataset directory holds the record files in ``records/`` and a Parquet index in ``index/``. Records use TFRecord
framing, with all numbers little-endian::

    uint64 payload size | uint32 masked CRC-32C of that size | payload | uint32 masked CRC-32C of the payload
    payload = int64 doc_id | uint8 1 if doc_id is not null | uint8 bytes per token (2 or 4) | token ids

Each task attempt writes uniquely named files, and Spark commits the index rows of only one attempt. Orphaned files
from uncommitted attempts are therefore never read, and a dataset is complete if and only if its index is.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.errors import InputError, MissingInputError
from driftline.llm.checksums import masked_crc32c
from driftline.llm.corpus import slices_by_size, text_slices
from driftline.llm.tokens import ENCODING_WEIGHT, ID_TYPE, Encoder, encodable_text
from driftline.operators.lookup import LookupTable
from driftline.sources import files

FILE_BYTES = 256 * 2**20

_SIZE_BYTES, _CHECKSUM_BYTES = 8, 4
_PAYLOAD_HEADER_FORMAT = "<q?B"
_INDEX_SCHEMA = "part int, file string, offset long, size long, doc_id long, start_in_part long, n_tokens long"
_COMPLETION_MARKER = "_complete"


class CorruptRecordError(InputError):
    """Raised when a record fails size or checksum validation."""


def _serialize(doc_id: int | None, ids: bytes) -> bytes:
    tokens = np.frombuffer(ids, ID_TYPE)
    packed = tokens.astype("<u2") if tokens.max() < 2**16 else tokens
    return (
        struct.pack(
            _PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, packed.itemsize
        )
        + packed.tobytes()
    )


def _deserialize(payload: bytes) -> tuple[int | None, bytes]:
    doc_id, has_id, bytes_per_token = struct.unpack_from(
        _PAYLOAD_HEADER_FORMAT, payload
    )
    tokens = np.frombuffer(
        payload, f"<u{bytes_per_token}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return doc_id if has_id else None, tokens.astype(ID_TYPE).tobytes()


def _append_checksums(messages: Sequence[bytes]) -> list[bytes]:
    checksums = (
        checksum.to_bytes(_CHECKSUM_BYTES, "little")
        for checksum in masked_crc32c(messages)
    )
    return [
        message + checksum
        for message, checksum in zip(messages, checksums, strict=True)
    ]


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Frame each payload with a length prefix and checksums."""
    headers = _append_checksums(
        [len(payload).to_bytes(_SIZE_BYTES, "little") for payload in payloads]
    )
    return [
        header + body
        for header, body in zip(headers, _append_checksums(payloads), strict=True)
    ]


def _record_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri) + "/records")


def _write_part(
    uri: str, encoder: Encoder, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents, rolling over to a new file after ``file_bytes``, and yield their index rows."""
    fs, records_dir = _record_folder(uri)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    tokens_written = 0
    chunks = (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], ENCODING_WEIGHT)
    )
    for file_index, first_chunk in enumerate(chunks):
        file_name = f"part-{partition_id:06d}-{file_index:04d}-{attempt_id}.records"
        fs.create_dir(records_dir)
        with fs.open_output_stream(f"{records_dir}/{file_name}") as file:
            for docs in chain([first_chunk], chunks):
                ids = encoder.encode(docs["text"])
                records = frame_records(
                    list(map(_serialize, docs["doc_id"].to_pylist(), ids))
                )
                sizes, n_tokens = (
                    np.array(list(map(len, records))),
                    np.array(list(map(len, ids))) // ID_TYPE.itemsize,
                )
                entries = {
                    "part": np.full(len(ids), partition_id, np.int32),
                    "file": pa.repeat(file_name, len(ids)),
                    "offset": file.tell() + np.cumsum(sizes) - sizes,
                    "size": sizes,
                    "doc_id": docs["doc_id"],
                    "start_in_part": tokens_written + np.cumsum(n_tokens) - n_tokens,
                    "n_tokens": n_tokens,
                }
                file.write(b"".join(records))
                tokens_written += n_tokens.sum()
                yield pa.record_batch(entries)
                if file.tell() >= file_bytes:
                    break


def write_records(
    docs: DataFrame, path: str, encoder: Encoder, file_bytes: int = FILE_BYTES
) -> None:
    """Write one record per row, sorted by ascending ``doc_id``, to a new directory accessible to all executors.

    Null ids sort last, and ties are broken by a hash of the text. Rows are not deduplicated. Null or empty text is
    encoded as just the end token, and empty input produces an empty index. Fails if an index already exists at
    ``path``.
    """
    spark = docs.sparkSession
    # The input partition id is only a salt that spreads heavily duplicated rows across tasks.
    salt = F.spark_partition_id().alias("origin")
    texts = docs.select(
        F.col("doc_id").cast("long"), encodable_text().alias("text"), salt
    )
    order = [F.col("doc_id").asc_nulls_last(), "digest", "origin"]
    sorted_df = (
        texts.withColumn("digest", F.xxhash64("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    write_partition = partial(
        _write_part, files.qualified_uri(spark, path), encoder, file_bytes
    )
    sorted_df.select("doc_id", "text").mapInArrow(
        write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{path}/index")
    files.create(spark, f"{path}/{_COMPLETION_MARKER}")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``doc_id``, ``file``, ``offset``, ``size``, ``n_tokens`` and global token offset ``start``."""
    if _COMPLETION_MARKER not in files.names_in(spark, path):
        raise MissingInputError(f"No finished records at {path}")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    # The unpartitioned window processes only one row per write task.
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    starts = totals.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias(
            "part_start"
        ),
    )
    joined = LookupTable.measured(starts).join(index, ["part"])
    return joined.selectExpr(
        "doc_id",
        "file",
        "offset",
        "size",
        "n_tokens",
        "part_start + start_in_part AS start",
    )


def _fetch_records(
    fs: FileSystem, records_dir: str, entries: pa.RecordBatch
) -> list[bytes]:
    """Read the raw record for each index entry, opening each file once and coalescing contiguous reads."""
    file_names = entries["file"].dictionary_encode()
    offsets = entries["offset"].to_numpy()
    sizes = entries["size"].to_numpy()
    records = [b""] * len(entries)
    for file_index, file_name in enumerate(file_names.dictionary.to_pylist()):
        rows = np.flatnonzero(file_names.indices.to_numpy() == file_index)
        starts = offsets[rows]
        ends = offsets[rows] + sizes[rows]
        with fs.open_input_file(f"{records_dir}/{file_name}") as file:
            for first, stop in pairwise(
                [0, *np.flatnonzero(starts[1:] != ends[:-1]) + 1, len(rows)]
            ):
                reader = pa.BufferReader(
                    file.read_at(ends[stop - 1] - starts[first], starts[first])
                )
                for row in rows[first:stop]:
                    records[row] = reader.read(sizes[row])
    return records


def _read_part(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, records_dir = _record_folder(uri)
    for entries in (
        batch[rows]
        for batch in batches
        for rows in slices_by_size(batch["size"].to_numpy())
    ):
        records = _fetch_records(fs, records_dir, entries)
        payloads = [
            record[_SIZE_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
            for record in records
        ]
        for row, (record, expected) in enumerate(
            zip(records, frame_records(payloads), strict=True)
        ):
            if record != expected:
                raise CorruptRecordError(
                    f"Damaged record at byte {entries['offset'][row]} of {entries['file'][row]}"
                )
        doc_ids, ids = zip(*map(_deserialize, payloads), strict=True)
        columns = [
            pa.array(doc_ids, pa.int64()),
            entries["start"],
            pa.array(ids, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "ids"])


def read_records(
    spark: SparkSession, path: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` for all records, or for the given index entries in their order.

    All sizes and checksums are validated. A corrupt record raises ``CorruptRecordError`` in the task that reads it.
    """
    entries = read_index(spark, path) if entries is None else entries
    read = partial(_read_part, files.qualified_uri(spark, path))
    return entries.select("file", "offset", "size", "start").mapInArrow(
        read, "doc_id long, start long, ids binary"
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read all records in a pseudo-random order determined by ``seed``. Only the index is shuffled, not the tokens."""
    return read_records(
        spark, path, read_index(spark, path).orderBy(F.xxhash64(F.lit(seed), "start"))
    )
