"""Pack documents into fixed-capacity training sequences with best-two-fit bin packing (Friesen and Langston, 1991)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.corpus import unpack_document
from driftline.llm.tokens import ID_TYPE, Encoder, token_id_count, with_token_ids
from driftline.runtime import stage_to_parquet

CAPACITY = 2048

# Pieces are hash-partitioned into pools of about this size, and each pool is packed by a single task.
POOL_PIECES = 16_384


class _ItemPool:
    """Unpacked items indexed by size. Available sizes are tracked in two bitsets, one forward and one reversed."""

    def __init__(self, sizes: Sequence[int], capacity: int) -> None:
        self._sizes, self._capacity = sizes, capacity
        self._items: dict[int, list[int]] = defaultdict(list)
        self._stock = self._mirrored = 0
        for item in reversed(range(len(sizes))):
            self.put(item)

    def _toggle(self, size: int) -> None:
        self._stock ^= 1 << size
        self._mirrored ^= 1 << (self._capacity - size)

    def put(self, item: int) -> None:
        size = self._sizes[item]
        if not self._items[size]:
            self._toggle(size)
        self._items[size].append(item)

    def take(self, size: int) -> int:
        if len(self._items[size]) == 1:
            self._toggle(size)
        return self._items[size].pop()

    def largest(self, limit: int) -> int:
        """Return the largest available size up to ``limit``, or -1 if there is none."""
        return (self._stock & ((2 << limit) - 1)).bit_length() - 1

    def tightest_pair(self, lower: int, upper: int) -> tuple[int, int] | None:
        """Return the two available sizes with the largest sum in (lower, upper], or None.

        Ties go to the most balanced pair, which saves small items for later bins.
        """
        for total in range(upper, lower, -1):
            half = total // 2
            if total % 2 == 0 and len(self._items[half]) < 2:
                half -= 1
            if (
                candidate_mask := self._stock
                & (self._mirrored >> (self._capacity - total))
                & ((2 << half) - 1)
            ):
                smaller = candidate_mask.bit_length() - 1
                return total - smaller, smaller
        return None


def best_two_fit(sizes: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the items of each bin as indices into ``sizes``. Items of equal size are packed in input order.

    Each bin is filled greedily with the largest items that fit. If space remains, its smallest item is swapped for the
    best-fitting unpacked pair. A bin's only item is never swapped out, as it would be no easier to place later.
    """
    if not all(0 <= size <= capacity for size in sizes):
        raise ValueError(f"Every length must be between 0 and {capacity}")
    pool = _ItemPool(sizes, capacity)
    while pool.largest(capacity) >= 0:
        items, free_space = [], capacity
        while (size := pool.largest(free_space)) >= 0:
            items.append(pool.take(size))
            free_space -= size
        min_size = sizes[items[-1]]
        if len(items) > 1 and (
            pair := pool.tightest_pair(min_size, min_size + free_space)
        ):
            evicted = items.pop()
            items.extend(pool.take(size) for size in pair)
            pool.put(evicted)
        yield items


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise and split documents into pieces with ``doc_id``, ``piece`` index, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` tokens are split, and only the first piece may be shorter than that.
    A null or empty text yields one piece holding the end token. Duplicate rows each produce their own pieces.
    """
    encoded = with_token_ids(docs.select("doc_id", "text"), encoder).select(
        "doc_id", "ids", token_id_count().alias("n")
    )
    pieces = encoded.selectExpr(
        "*", f"explode(sequence(0, int((n - 1) div {capacity}))) AS piece"
    )
    end = (F.col("n") - 1) % capacity + 1 + F.col("piece").cast("long") * capacity
    start = F.greatest(end - capacity, F.lit(0))
    byte_offset, byte_length = (
        (count * ID_TYPE.itemsize).cast("int") for count in (start, end - start)
    )
    ids = F.col("ids").substr(byte_offset + 1, byte_length)
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        ids.alias("ids"),
    )


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Pack rows contiguously by ``length``, adding each row's ``sequence_id`` and ``offset`` within that sequence.

    Only row ids and lengths are shuffled to the pools, and full-length pieces bypass them. Every row, including
    duplicates, is assigned exactly once. A null length counts as 0, and a length above the capacity raises an error.
    """
    size = F.coalesce("length", F.lit(0)).alias("size")
    # Materialise the row ids so that they stay stable across task retries.
    indexed = stage_to_parquet(
        pieces.select(
            F.monotonically_increasing_id().alias("row"),
            size,
            F.struct("*").alias("doc"),
        )
    )
    partial_pieces = indexed.filter(F.col("size") != capacity).select("row", "size")
    n_pools = max(math.ceil(partial_pieces.count() / pool_pieces), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("row")
        row_ids = pool["row"].to_numpy()
        sizes = pool["size"].to_pylist()
        sequence_ids = np.empty_like(row_ids)
        offsets = np.empty_like(row_ids)
        for items in best_two_fit(sizes, capacity):
            offset = 0
            for item in items:
                sequence_ids[item], offsets[item] = row_ids[items[0]], offset
                offset += sizes[item]
        return pa.table(
            {"row": row_ids, "sequence_id": sequence_ids, "offset": offsets}
        )

    by_pool = partial_pieces.withColumn(
        "pool", F.pmod(F.xxhash64("row"), F.lit(n_pools))
    ).groupBy("pool")
    packed = indexed.join(
        by_pool.applyInArrow(pack_pool, "row long, sequence_id long, offset long"),
        "row",
        "left",
    )
    return unpack_document(
        packed,
        sequence_id=F.coalesce("sequence_id", "row"),
        offset=F.coalesce("offset", F.lit(0)),
    )


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, unpadded ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = (
        pack(split_into_pieces(docs, encoder, capacity), capacity)
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    ids_sql = "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids"
    return sequences.selectExpr(
        "sequence_id", ids_sql, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )
