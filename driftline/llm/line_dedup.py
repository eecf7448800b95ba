"""Deduplicate runs of lines by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only DataFrame functions.

A *run* is a sequence of consecutive lines, ignoring blank ones, with at least ``run_lines`` lines or at least
``run_words`` words. A line is removed if and only if it is part of a run that also starts earlier in the corpus.

1. The shortest run starting at each line is a window, and its minimum line hash is a fingerprint. Adjacent windows
   often select the same line, and identical windows always do, so duplicate runs are guaranteed to share a fingerprint.
2. Positions are joined on fingerprint. Only those whose fingerprint was also selected elsewhere remain candidates.
3. Each candidate is extended line by line in both directions, and the extensions that form a run are compared
   by 128-bit digests. Longer matches need no extra step, because the runs around their fingerprints overlap.
4. Each extension is joined only to the first occurrence of the same lines, not pairwise, and removed if it is later.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.corpus import (
    join_by_document_key,
    document_key,
    let,
    unpack_document,
)
from driftline.operators.lookup import LookupTable
from driftline.runtime import stage_to_parquet

RUN_LINES = 3
RUN_WORDS = 50


def _hash_lines(run_words: int) -> Column:
    """Return two independent hashes, the line number and the word count (up to ``run_words``) per non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        # Leading or trailing whitespace produces empty tokens, which must not be counted.
        n_words = F.size(F.array_remove(F.split(line, r"\s+", run_words + 1), ""))
        hashes = F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias(
            "check"
        )
        return F.struct(*hashes, line_number.alias("number"), n_words.alias("words"))

    return F.filter(
        F.transform(F.split("text", "\n"), hash_line), lambda line: line["words"] > 0
    )


@dataclass(frozen=True)
class _Winnowing:
    """Column expressions for winnowing a document's hashed lines with the given run thresholds."""

    run_lines: int
    run_words: int

    @property
    def reach(self) -> int:
        """The maximum number of lines compared at once; at least two, to cover blank lines inside a longer match."""
        return max(self.run_lines, 2)

    def _runs(self, lines: Column, start: Column, min_length: Column) -> Column:
        """Return the runs that begin at ``start`` and have at least ``min_length`` lines, shortest first."""

        def is_run(span: Column) -> Column:
            n_words = F.aggregate(
                span["words"], F.lit(0), lambda acc, count: acc + count
            )
            return (F.size(span) >= self.run_lines) | (n_words >= self.run_words)

        lengths = F.sequence(
            min_length, F.least(F.size(lines) - start, F.lit(self.reach))
        )
        return F.filter(
            F.transform(lengths, lambda length: F.slice(lines, start + 1, length)),
            is_run,
        )

    def minima(self, lines: Column) -> Column:
        """Return the distinct positions of each window's minimum hash, taking the leftmost on ties."""

        def find_argmin(_: Column, start: Column) -> Column:
            window = F.get(self._runs(lines, start, F.lit(1)), 0)["hash"]
            return (
                start
                + let(
                    window, lambda hashes: F.array_position(hashes, F.array_min(hashes))
                ).cast("int")
                - 1
            )

        return F.array_distinct(F.array_compact(F.transform(lines, find_argmin)))

    def position(self, lines: Column, index: Column) -> Column:
        """Return a line's ``fingerprint``, index (``place``), context (``around``) and offset in it (``before``)."""
        n_before = F.least(index, F.lit(self.reach - 1))
        context = F.slice(lines, index - n_before + 1, n_before + self.reach)
        fields = {
            "fingerprint": lines[index]["hash"],
            "place": index,
            "before": n_before,
            "around": context,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def extensions(self, context: Column, n_before: Column) -> Column:
        """Return the digests and the ``first`` and ``last`` line numbers of each run that covers a position."""

        def hash_run(run: Column) -> Column:
            digests = F.xxhash64(run["hash"]).alias("digest"), F.xxhash64(
                run["check"]
            ).alias("check")
            return F.struct(
                *digests,
                run[0]["number"].alias("first"),
                F.element_at(run, -1)["number"].alias("last"),
            )

        by_start = F.transform(
            F.sequence(F.lit(0), n_before),
            lambda left: self._runs(context, n_before - left, left + 1),
        )
        return F.transform(F.flatten(by_start), hash_run)


def find_repeated_lines(
    docs: DataFrame, run_lines: int = RUN_LINES, run_words: int = RUN_WORDS
) -> DataFrame:
    """Return the ``key`` and the sorted, zero-based ``removed_lines`` of each document that has lines to remove."""
    if min(run_lines, run_words) < 1:
        raise ValueError("run_lines and run_words must be at least 1")
    winnowing = _Winnowing(run_lines, run_words)
    lines = F.col("lines")
    hashed = docs.select(document_key(), _hash_lines(run_words).alias("lines"))
    winnowed = stage_to_parquet(hashed.withColumn("minima", winnowing.minima(lines)))
    positions = winnowed.select(
        "key",
        F.inline(F.transform("minima", lambda index: winnowing.position(lines, index))),
    )

    is_shared = F.expr(
        "min(xxhash64(key, place)) < max(xxhash64(key, place)) AS shared"
    )
    fingerprints = positions.groupBy("fingerprint").agg(
        is_shared, F.count("*").alias("n")
    )
    shared_fingerprints = LookupTable.measured(
        fingerprints.filter("shared").select("fingerprint", "n")
    )
    extensions = F.inline(winnowing.extensions(F.col("around"), F.col("before")))
    runs = shared_fingerprints.join(positions, ["fingerprint"], counted_in="n").select(
        "key", extensions
    )

    first_seen = runs.groupBy("digest", "check").agg(
        F.expr("min(struct(key, first)) AS origin"), F.count("*").alias("n")
    )
    matched = LookupTable.measured(first_seen.filter("n > 1")).join(
        runs, ["digest", "check"], counted_in="n"
    )
    duplicates = matched.filter("struct(key, first) > origin").selectExpr(
        "key", "explode(sequence(first, last)) AS line"
    )
    return duplicates.groupBy("key").agg(
        F.sort_array(F.collect_set("line")).alias("removed_lines")
    )


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    return F.when(removed_lines.isNull(), text).otherwise(
        let(F.split(text, "\n"), rebuild_text)
    )


def with_lines_deduplicated(
    docs: DataFrame, run_lines: int = RUN_LINES, run_words: int = RUN_WORDS
) -> DataFrame:
    """Remove duplicate runs from ``text`` and add their line numbers as ``removed_lines``, preserving all rows.

    Lines are split on line feeds and compared byte for byte. Documents are ordered by id, nulls last, then by text
    hash. Duplicates within a single document are also removed, as are blank lines inside a removed run.
    The first occurrence of every line is kept. Null and empty texts are unchanged, and duplicate rows count as one
    document, so they are not deduplicated against each other.
    """
    joined = join_by_document_key(docs, find_repeated_lines(docs, run_lines, run_words))
    removed = F.col("removed_lines")
    return unpack_document(
        joined,
        text=_remove_lines(F.col("doc.text"), removed),
        removed_lines=F.coalesce(removed, F.array()),
    )


def drop_repeated_lines(
    docs: DataFrame, run_lines: int = RUN_LINES, run_words: int = RUN_WORDS
) -> DataFrame:
    """Like ``with_lines_deduplicated``, but add no column and drop documents that deduplication leaves blank."""
    joined = join_by_document_key(docs, find_repeated_lines(docs, run_lines, run_words))
    deduped = joined.withColumn(
        "text", _remove_lines(F.col("doc.text"), F.col("removed_lines"))
    )
    return unpack_document(
        deduped.filter(F.col("removed_lines").isNull() | F.col("text").rlike(r"\S")),
        text=F.col("text"),
    )
