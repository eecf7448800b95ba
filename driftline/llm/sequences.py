"""Exact distributed n-gram counting and lookup, without collecting or broadcasting any table.

Documents are batched into *blocks*, and n-gram tables are hash-partitioned into *buckets*. A block sends each bucket
one packed request with its distinct keys, so an n-gram is shuffled once per block regardless of its frequency. A
unigram is keyed by the word itself. A longer n-gram is keyed by the ids of its ``context`` (all but the last word) and
its ``suffix`` (all but the first word). The lookup responses for order n therefore provide the keys for order n + 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from driftline.llm.corpus import to_bytes_and_offsets, text_slices, text_or_empty
from driftline.runtime import briefly_staged, estimate_num_partitions

# Bytes of input text per bucket. This bounds the number of keys a task holds in memory.
BUCKET_BYTES = 16 * 2**20

# A block is stored as one row per request plus a state row with a null bucket. The state row holds the per-document
# ``totals`` and ``places``, the 1-based position of each token's key in the requests.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": "int64",
        "bucket": "int64",
        "keys": "binary",
        "counts": "binary",
        "places": "binary",
        "totals": "binary",
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {"block": "int64", "bucket": "int64", "ranks": "binary", "values": "binary"}
)

_BYTE_WEIGHTS = np.random.RandomState(0).randint(2**30, size=256)


def bucket_count(docs: DataFrame) -> int:
    total_bytes = docs.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0]
    return estimate_num_partitions(docs.sparkSession, total_bytes or 0, BUCKET_BYTES)


def with_keys(ngrams: DataFrame, n_buckets: int, width: int) -> DataFrame:
    """Add ``bucket`` and ``key`` columns, derived from the n-gram ids and the ``width`` of the previous order."""
    return ngrams.selectExpr(
        "*",
        f"id % {n_buckets} AS bucket",
        f"context * {width} + suffix div {n_buckets} AS key",
    )


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def _decompress(packed: bytes) -> pa.Buffer:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd")


def _pack_numbers(numbers: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them, so that small values are stored compactly."""
    byte_width = int(numbers.max(initial=0)).bit_length() // 8 + 1
    raw = numbers.astype("<i8", copy=False).view(np.uint8)
    return bytes([byte_width]) + _compress(
        np.concatenate([raw[i::8] for i in range(byte_width)]).tobytes()
    )


def _unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(_decompress(packed[1:]), np.uint8).reshape(packed[0], -1)
    raw = np.zeros(8 * planes.shape[1], np.uint8)
    for i, plane in enumerate(planes):
        raw[i::8] = plane
    return raw.view("<i8")


def _pack_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return _compress(sink.getvalue().to_pybytes())


def _unpack_table(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(_decompress(packed)).read_all()


def _unpack_keys(requests: pa.Table, is_unigram: bool) -> list[pa.Array]:
    if is_unigram:
        return [
            _unpack_table(packed)["word"].combine_chunks()
            for packed in requests["keys"].to_pylist()
        ]
    return [
        pa.array(_unpack_numbers(packed).cumsum())
        for packed in requests["keys"].to_pylist()
    ]


def _group_by_bucket(
    bucket_ids: np.ndarray, n_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty bucket in ascending order, along with its indices in ``bucket_ids``."""
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable")
    return (
        (bucket, idx)
        for bucket, idx in enumerate(np.split(order, np.bincount(bucket_ids).cumsum()))
        if len(idx)
    )


def _build_block(
    block_id: int, requests: list[dict], positions: np.ndarray, totals: pa.Table
) -> pa.Table:
    state = {"places": _pack_numbers(positions), "totals": _pack_table(totals)}
    return pa.Table.from_pylist(
        [{"block": block_id, **row} for row in (*requests, state)], _BLOCK_SCHEMA
    )


def _build_word_block(block_id: int, docs: pa.RecordBatch, n_buckets: int) -> pa.Table:
    """Build a block of unigram requests. Each text must end in a space so that splitting yields an empty end token."""
    tokens = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.ascii_lower(docs["text"]))
    )
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary
    codes = encoded.indices.to_numpy()
    word_bytes, offsets = to_bytes_and_offsets(words)
    bucket_ids = (
        np.diff(np.concatenate([[0], _BYTE_WEIGHTS[word_bytes].cumsum()])[offsets])
        % n_buckets
    )

    requests = []
    counts = np.bincount(codes)
    positions = np.zeros(len(words), np.int64)
    next_position = 1
    for bucket, idx in _group_by_bucket(bucket_ids, n_buckets):
        keys = _pack_table(pa.table({"word": words.take(idx)}))
        requests.append(
            {"bucket": bucket, "keys": keys, "counts": _pack_numbers(counts[idx])}
        )
        positions[idx] = next_position + np.arange(len(idx))
        next_position += len(idx)
    totals = pa.table(
        {"doc_id": docs["doc_id"], "n_tokens": tokens.value_lengths().cast("int64")}
    )
    return _build_block(block_id, requests, positions[codes], totals)


def _build_sequence_block(
    block_id: int,
    contexts: np.ndarray,
    suffixes: np.ndarray,
    totals: pa.Table,
    n_buckets: int,
    width: int,
) -> pa.Table:
    """Build a block of requests for the n-gram ending at each token, where both its context and suffix have an id."""
    valid_idx = np.flatnonzero((contexts >= 0) & (suffixes >= 0))
    requests = []
    positions = np.zeros(len(contexts), np.int64)
    next_position = 1
    contexts = contexts[valid_idx]
    suffixes = suffixes[valid_idx]
    # The key omits the suffix's remainder, which can be recovered from the bucket and the context.
    all_keys = contexts * width + suffixes // n_buckets
    for bucket, idx in _group_by_bucket((contexts + suffixes) % n_buckets, n_buckets):
        keys, codes, counts = np.unique(
            all_keys[idx], return_inverse=True, return_counts=True
        )
        deltas = np.diff(keys, prepend=0)
        requests.append(
            {
                "bucket": bucket,
                "keys": _pack_numbers(deltas),
                "counts": _pack_numbers(counts),
            }
        )
        positions[valid_idx[idx]] = next_position + codes
        next_position += len(keys)
    return _build_block(block_id, requests, positions, totals)


def _merge_responses(
    state: pa.Table, responses: pa.Table, sum_cols: Sequence[str], n_buckets: int
) -> tuple[np.ndarray, pa.Table]:
    """Return the n-gram id for each token in a block (negative if unmatched) and the block's updated totals."""
    rows = responses.sort_by("bucket").to_pylist()
    positions = _unpack_numbers(state["places"][0].as_py())
    ids = np.concatenate(
        [
            [-1],
            *(
                (_unpack_numbers(row["ranks"]) - 1) * n_buckets + row["bucket"]
                for row in rows
            ),
        ]
    )
    prev_totals = _unpack_table(state["totals"][0].as_py())
    totals = {name: prev_totals[name] for name in prev_totals.column_names}
    values = np.concatenate(
        [
            np.zeros(len(sum_cols)),
            *(np.frombuffer(_decompress(row["values"])) for row in rows),
        ]
    )
    for name, column in zip(
        sum_cols, values.reshape(len(ids), len(sum_cols)).T, strict=True
    ):
        totals[name] = np.add.reduceat(
            column[positions], _start_offsets(prev_totals)
        ) + np.asarray(totals.get(name, 0))
    return ids[positions], pa.table(totals)


def _start_offsets(totals: pa.Table) -> np.ndarray:
    lengths = totals["n_tokens"].to_numpy()
    return lengths.cumsum() - lengths


class NgramWalker:
    """Tracks the n-gram ending at each token of every document, extending it by one word per step.

    Lookup tables must have ``bucket``, ``key`` and ``id`` columns. Their ``sum_cols`` are summed per document. Only
    the latest step is staged in scratch storage, and it is released when the walker is closed.
    """

    def __init__(self, docs: DataFrame, n_buckets: int, n_salts: int = 1) -> None:
        """Stage the unigram blocks. Use k salts if ``docs`` has k times the text that the buckets were sized for."""

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slices = (
                batch[rows] for batch in batches for rows in text_slices(batch["text"])
            )
            for block_id, rows in enumerate(
                slices, TaskContext.get().partitionId() << 32
            ):
                yield from _build_word_block(block_id, rows, n_buckets).to_batches()

        self._buckets = n_buckets
        self._salts = n_salts
        self._length = 1
        self._width = 0
        self._scratch = ExitStack()
        self._totals = {
            "doc_id": docs.schema["doc_id"].dataType.simpleString(),
            "n_tokens": "long",
        }
        padded = docs.select(
            "doc_id",
            F.concat(F.make_valid_utf8(text_or_empty()), F.lit(" ")).alias("text"),
        )
        self._store(padded.mapInArrow(build_blocks, from_arrow_schema(_BLOCK_SCHEMA)))

    def _store(self, blocks: DataFrame) -> None:
        with self._scratch:
            self._scratch = ExitStack()
            staged = self._scratch.enter_context(briefly_staged(blocks))
        self._requests = staged.where("bucket IS NOT NULL")
        self._own = (
            staged.where("bucket IS NULL")
            .select("block", "places", "totals")
            .groupBy("block")
        )

    def close(self) -> None:
        self._scratch.close()

    def counts(self, min_count: int) -> DataFrame:
        """Return the n-grams of the current order with a count ``n`` of at least ``min_count``, assigning new ids."""
        n_buckets = self._buckets
        is_unigram = self._length == 1

        def count_keys(requests: pa.Table) -> pa.Table:
            keys = pa.concat_arrays(
                _unpack_keys(requests, is_unigram)
            ).dictionary_encode()
            partial_counts = np.concatenate(
                [_unpack_numbers(packed) for packed in requests["counts"].to_pylist()]
            )
            counts = np.bincount(keys.indices.to_numpy(), partial_counts).astype(
                np.int64
            )
            idx = np.flatnonzero(counts >= min_count)
            idx, bucket = idx[np.argsort(-counts[idx])], np.full(
                len(idx), requests["bucket"][0].as_py()
            )
            ids = np.arange(len(idx)) * n_buckets + bucket
            return pa.table(
                {
                    "bucket": bucket,
                    "key": keys.dictionary.take(idx),
                    "id": ids,
                    "n": counts[idx],
                }
            )

        schema = (
            f"bucket long, key {'string' if is_unigram else 'long'}, id long, n long"
        )
        counts_df = (
            self._requests.select("bucket", "keys", "counts")
            .groupBy("bucket")
            .applyInArrow(count_keys, schema)
        )
        if is_unigram:
            return counts_df
        suffix_expr = f"key % {self._width} * {n_buckets} + pmod(bucket - context, {n_buckets}) AS suffix"
        return counts_df.selectExpr(
            "*", f"key div {self._width} AS context"
        ).selectExpr("*", suffix_expr)

    def _answers(self, table: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
        n_buckets = self._buckets
        is_unigram = self._length == 1

        def lookup_keys(requests: pa.Table, entries: pa.Table) -> pa.Table:
            if not len(requests):
                return _RESPONSE_SCHEMA.empty_table()
            keys = _unpack_keys(requests, is_unigram)
            entry_idx = (
                pc.index_in(pa.concat_arrays(keys), entries["key"].combine_chunks())
                .fill_null(-1)
                .to_numpy()
            )
            ranks = np.append(entries["id"].to_numpy() // n_buckets + 1, 0)
            values = np.zeros((len(ranks), len(sum_cols)))
            for col_idx, name in enumerate(sum_cols):
                values[:-1, col_idx] = entries[name].to_numpy()
            splits = np.split(
                entry_idx, np.cumsum([len(request_keys) for request_keys in keys])[:-1]
            )
            packed = [_pack_numbers(ranks[idx]) for idx in splits], [
                _compress(values[idx].tobytes()) for idx in splits
            ]
            return pa.table(
                [requests["block"], requests["bucket"], *packed], _RESPONSE_SCHEMA
            )

        salted = self._requests.selectExpr(
            "bucket", f"pmod(hash(block), {self._salts}) AS salt", "block", "keys"
        )
        replicas = table.selectExpr(
            "bucket",
            f"explode(sequence(0, {self._salts - 1})) AS salt",
            "key",
            "id",
            *sum_cols,
        )
        cogrouped = salted.groupBy("bucket", "salt").cogroup(
            replicas.groupBy("bucket", "salt")
        )
        return cogrouped.applyInArrow(lookup_keys, from_arrow_schema(_RESPONSE_SCHEMA))

    def lengthen(
        self, table: DataFrame, width: int, sum_cols: Sequence[str] = ()
    ) -> None:
        """Extend the n-grams found in ``table`` by one word. ``width`` is an upper bound on its ids per bucket."""
        n_buckets = self._buckets
        is_unigram = self._length == 1

        def build_next_block(state: pa.Table, responses: pa.Table) -> pa.Table:
            ids, totals = _merge_responses(state, responses, sum_cols, n_buckets)
            # The end token doubles as the start token, but longer contexts must not cross document boundaries.
            contexts = np.roll(ids, 1)
            if not is_unigram:
                contexts[_start_offsets(totals)] = -1
            return _build_sequence_block(
                state["block"][0].as_py(), contexts, ids, totals, n_buckets, width
            )

        cogrouped = self._own.cogroup(self._answers(table, sum_cols).groupBy("block"))
        self._store(
            cogrouped.applyInArrow(build_next_block, from_arrow_schema(_BLOCK_SCHEMA))
        )
        self._length, self._width = self._length + 1, width
        self._totals |= dict.fromkeys(sum_cols, "double")

    def totals(self, table: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
        """Return each document's ``doc_id``, ``n_tokens`` and sums over all steps plus a final lookup in ``table``."""
        n_buckets = self._buckets

        def compute_totals(state: pa.Table, responses: pa.Table) -> pa.Table:
            return _merge_responses(state, responses, sum_cols, n_buckets)[1]

        col_types = self._totals | dict.fromkeys(sum_cols, "double")
        cogrouped = self._own.cogroup(self._answers(table, sum_cols).groupBy("block"))
        return cogrouped.applyInArrow(
            compute_totals,
            ", ".join(f"{name} {dtype}" for name, dtype in col_types.items()),
        )
