"""Detect and remove benchmark text in training documents, using only DataFrame functions.

The benchmark's word windows (n-grams) are broadcast as a hash set and documents are scanned map-side, so only hits
are shuffled. A benchmark too large for one broadcast is split into blocks, one scan each, with the same result.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter than a window
yields one window, and a null or wordless item yields none. An item with a null id can match but is not listed.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.corpus import (
    join_by_document_key,
    document_key,
    let,
    unpack_document,
    text_or_empty,
)
from driftline.operators import lookup
from driftline.operators.lookup import LookupTable
from driftline.runtime import stage_to_parquet, union_all

WINDOW_WORDS = 13

# A document is contaminated if hits cover at least this percentage of its words.
HIT_PERCENT = 5

# Listing the characters individually lets Java's regex engine use a bitmap, which is much faster than ranges.
_SEPARATORS = "".join(
    rf"\x{byte:02X}" for byte in range(0x80) if not chr(byte).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# Positions are prefiltered on a hash of this many words, which avoids hashing the full window at nearly all of them.
_PREFIX_WORDS = 3

# Documents are scanned in overlapping chunks, so row size stays bounded regardless of document length.
_CHUNK_WORDS = 512


def _words() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, window_words), " ")
        )

    windows = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(let(_words(), build_windows)).alias("window"),
    )
    return windows.filter("window != ''").distinct()


def _split_into_chunks(docs: DataFrame, window_words: int) -> DataFrame:
    def build_chunks(words: Column) -> Column:
        def chunk_at(offset: Column) -> Column:
            chunk = F.slice(words, offset + 1, _CHUNK_WORDS + window_words - 1)
            return F.struct(
                F.size(words).alias("n_words"),
                offset.alias("base"),
                chunk.alias("words"),
            )

        offsets = F.sequence(F.lit(0), F.size(words) - 1, F.lit(_CHUNK_WORDS))
        return F.when(F.size(words) > 0, F.transform(offsets, chunk_at))

    return docs.select(document_key(), "text").select(
        "key", F.inline(let(_words(), build_chunks))
    )


def _find_occurrences(chunks: DataFrame, windows: DataFrame) -> DataFrame:
    """Find every occurrence of the windows in the chunks. ``windows`` must be small enough to broadcast."""
    tokenised = windows.selectExpr("window", "split(window, ' ') AS words")
    patterns = tokenised.selectExpr("*", "size(words) AS length", "0 AS at")
    min_length = patterns.agg(F.min("length")).first()[0] or 1
    prefix_words = (
        F.get("words", F.col("at") + n) for n in range(min(min_length, _PREFIX_WORDS))
    )
    prefix_hash = F.xxhash64(*prefix_words).alias("opening")
    prefixes = patterns.select(prefix_hash, "length").distinct()
    hash_set = patterns.select(F.xxhash64("words").alias("hash"), "length", "window")

    positions = chunks.selectExpr(
        "*", f"explode(sequence(0, least(size(words), {_CHUNK_WORDS}) - 1)) AS at"
    )
    candidates = positions.select("*", prefix_hash).join(
        F.broadcast(prefixes), "opening"
    )
    doc_window = F.slice("words", F.col("at") + 1, F.col("length"))
    hits = candidates.withColumn("hash", F.xxhash64(doc_window)).join(
        F.broadcast(hash_set), ["hash", "length"]
    )
    verified = hits.filter(F.array_join(doc_window, " ") == F.col("window"))
    return verified.selectExpr(
        "key", "n_words", "base + at AS start", "length", "window"
    )


def _find_hits(
    docs: DataFrame, item_windows: LookupTable, window_words: int
) -> DataFrame:
    n_blocks = max(math.ceil(item_windows.max_bytes / lookup.BROADCAST_BYTES), 1)
    windows = item_windows.table.select("window").distinct()
    chunks = _split_into_chunks(docs, window_words)
    block_id = F.pmod(F.xxhash64("window"), F.lit(n_blocks))
    return union_all(
        [
            stage_to_parquet(
                _find_occurrences(chunks, windows.filter(block_id == block))
            )
            for block in range(n_blocks)
        ]
    )


def _aggregate_hit_words(hits: DataFrame, hit_percent: int) -> DataFrame:
    spans = hits.groupBy("key", "n_words").agg(
        F.expr("collect_set(struct(start, length)) AS spans")
    )
    indices_sql = "sort_array(array_distinct(flatten(transform(spans, s -> sequence(s.start, s.start + s.length - 1)))))"
    doc_hits = spans.selectExpr("key", "n_words", f"{indices_sql} AS hit_words")
    return doc_hits.selectExpr(
        "key",
        "hit_words",
        f"100L * size(hit_words) >= {hit_percent}L * n_words AS contaminated",
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` by matching documents against a benchmark.

    ``benchmark`` needs ``item_id`` and ``text`` columns. ``hit_words`` holds the sorted, zero-based indices of the
    words covered by any matching window. ``item_ids`` holds the distinct ids of the matched items, sorted as strings.
    A null or empty text has no words and is not contaminated.
    """
    item_windows = LookupTable.measured(_benchmark_windows(benchmark, window_words))
    hits = _find_hits(docs, item_windows, window_words)
    matched_items = item_windows.join(
        hits.select("key", "window").distinct(), ["window"]
    )
    item_ids = matched_items.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return unpack_document(
        join_by_document_key(
            docs, _aggregate_hit_words(hits, hit_percent).join(item_ids, "key")
        ),
        n_words=F.regexp_count(
            F.coalesce("doc.text", F.lit("")), F.lit(_WORD_PATTERN)
        ).cast("long"),
        hit_words=F.coalesce("hit_words", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.coalesce("contaminated", F.lit(False)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    hit_percent: int = HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag as contaminated and return the rest unchanged."""
    hits = _find_hits(
        docs,
        LookupTable.measured(_benchmark_windows(benchmark, window_words)),
        window_words,
    )
    contaminated_keys = (
        _aggregate_hit_words(hits, hit_percent)
        .filter("contaminated")
        .select("key", "contaminated")
    )
    return unpack_document(
        join_by_document_key(docs, contaminated_keys).filter("contaminated IS NULL")
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and other content."""

    def drop_hit_words(words: Column) -> Column:
        clean_indices = F.array_except(
            F.sequence(F.lit(0), F.size(words) - 1), F.col("hit_words")
        )
        return F.array_join(F.transform(clean_indices, lambda i: words[i]), "")

    hits = _find_hits(
        docs,
        LookupTable.measured(_benchmark_windows(benchmark, window_words)),
        window_words,
    )
    text = F.col("doc.text")
    words_with_separators = F.regexp_extract_all(
        text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
    )
    cleaned_text = F.concat(
        F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        let(words_with_separators, drop_hit_words),
    )
    joined = join_by_document_key(
        docs, _aggregate_hit_words(hits, HIT_PERCENT).select("key", "hit_words")
    )
    return unpack_document(
        joined, text=F.when(F.col("hit_words").isNull(), text).otherwise(cleaned_text)
    )
