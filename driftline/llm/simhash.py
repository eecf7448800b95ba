"""Near-duplicate detection using SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from driftline.llm.corpus import (
    join_by_document_key,
    document_key,
    unpack_document,
    with_text_metrics,
)
from driftline.operators.components import connected_components
from driftline.operators.lookup import LookupTable
from driftline.runtime import checkpoint_dataframe, stage_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Maximum fingerprints per index bucket. Oversized buckets fall back to a meet-in-the-middle search.
BUCKET_LIMIT = 32

_BITS = 64
_SEED = 42
_VOTE_BATCH_SIZE = 65_535
_BUCKET_KEY = ["segment", "bucket"]


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash, setting each bit that is set in more than half of the word shingle hashes.

    ASCII letters are lowercased. Text shorter than a shingle counts as one shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join(map(xxh64_digest, shingles, repeat(_SEED))), np.uint8
    ).reshape(-1, _BITS // 8)
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        votes += (
            np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE])
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), signed=True)


def _bit_mask(bits: Sequence[int]) -> str:
    return f"{sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)}L"


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> Column:
    """Build an array column of all XOR masks that flip at most ``radius`` of the given bits."""
    masks = (
        _bit_mask(flipped)
        for size in range(radius + 1)
        for flipped in combinations(bits, size)
    )
    return F.expr(f"array({', '.join(masks)})")


def _segment_radii(max_distance: int, n_segments: int) -> list[tuple[range, int]]:
    """Return the bit range and search radius of each segment that needs to be searched.

    If two fingerprints exceed the radius in every segment, their total Hamming distance exceeds ``max_distance``.
    """
    radii = [
        (max_distance - segment) // n_segments
        for segment in range(min(n_segments, max_distance + 1))
    ]
    return [
        (range(_BITS * i // n_segments, _BITS * (i + 1) // n_segments), radius)
        for i, radius in enumerate(radii)
    ]


def _meet_in_the_middle_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs whose half-distance Hamming balls intersect. Work per fingerprint is bounded regardless of density."""

    def expand(alias: str, radius: int) -> DataFrame:
        exploded = fingerprints.select(
            "fingerprint",
            F.explode(_hamming_ball_masks(range(_BITS), radius)).alias("flip"),
        )
        return exploded.selectExpr(
            f"fingerprint AS {alias}", "fingerprint ^ flip AS point"
        )

    return (
        expand("src", (max_distance + 1) // 2)
        .join(expand("dst", max_distance // 2), "point")
        .filter("src < dst")
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Find all pairs ``src < dst`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Fingerprints are bucketed per segment. Each bucket probes the buckets in the Hamming ball around its value, and
    candidate pairs are verified on the full fingerprint. Probing per bucket rather than per member avoids skewed
    join keys. Oversized buckets and their neighbours fall back to a meet-in-the-middle search on full fingerprints.
    """
    segment_radii = _segment_radii(max_distance, n_segments)
    buckets = F.array(
        *(F.expr(f"fingerprint & {_bit_mask(bits)}") for bits, _ in segment_radii)
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(buckets).alias(*_BUCKET_KEY)
    )
    oversized = LookupTable.measured(
        entries.groupBy(_BUCKET_KEY).count().filter(F.col("count") > bucket_limit)
    )
    # Oversized buckets remain in the index with an empty member list.
    members = F.expr(
        "collect_list(fingerprint) FILTER (WHERE count IS NULL) AS members"
    )
    index = checkpoint_dataframe(
        oversized.join(entries, _BUCKET_KEY, "left", counted_in="count")
        .groupBy(_BUCKET_KEY)
        .agg(members)
    )

    segment_masks = F.array(
        *(_hamming_ball_masks(bits, radius) for bits, radius in segment_radii)
    )
    exploded = index.select(
        "*", F.explode(segment_masks[F.col("segment")]).alias("flip")
    )
    probes = exploded.selectExpr(
        "segment", "bucket AS home", "members AS askers", "bucket ^ flip AS bucket"
    )
    # Probe each bucket pair once, from the higher bucket value, and skip self-probes for single-member buckets.
    matches = checkpoint_dataframe(
        probes.filter("bucket < home OR bucket = home AND size(askers) != 1").join(
            index, _BUCKET_KEY
        )
    )
    candidates = matches.selectExpr("explode(askers) AS src", "members").selectExpr(
        "src", "explode(members) AS dst"
    )

    if oversized.max_rows:
        oversized_matches = matches.filter("size(askers) = 0 OR size(members) = 0")
        fallback_buckets = LookupTable.measured(
            oversized_matches.selectExpr(
                "segment", "explode(array(home, bucket)) AS bucket"
            ).distinct()
        )
        fallback_df = checkpoint_dataframe(
            fallback_buckets.join(entries, _BUCKET_KEY, "left_semi")
            .select("fingerprint")
            .distinct()
        )
        candidates = candidates.unionByName(
            _meet_in_the_middle_pairs(fallback_df, max_distance).drop("point")
        )
    verified = candidates.filter(f"bit_count(src ^ dst) BETWEEN 1 AND {max_distance}")
    return verified.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``first``, the smallest key in its duplicate group."""
    hash_text = partial(simhash, shingle_words=shingle_words)
    hashed_df = with_text_metrics(
        docs.select("doc_id", "text"),
        lambda text: (hash_text(text),),
        "fingerprint long",
    )
    staged = stage_to_parquet(hashed_df.select(document_key(), "fingerprint"))
    # Deduplicate identical fingerprints into a single node before the search.
    nodes = checkpoint_dataframe(
        staged.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_hamming_pairs(nodes, max_distance)
    ).withColumnRenamed("id", "fingerprint")

    duplicate_nodes = nodes.join(components, "fingerprint", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    members = checkpoint_dataframe(
        duplicate_nodes.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_keys = LookupTable.measured(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    groups = LookupTable.measured(
        canonical_keys.join(members.drop("first"), ["component"]).drop("component")
    )
    joined = groups.join(staged, ["fingerprint"], "left", counted_in="copies")
    return joined.select(
        "key", "fingerprint", F.coalesce("first", "key").alias("first"), "copies"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null and blank texts have fingerprint
    0 and are matched like any other. ``component_id`` is null only if every ``doc_id`` in the group is null.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, leaving its columns unchanged.

    Ties on id are broken by a hash of the text. If both match, an arbitrary one of the tied rows is kept.
    """
    duplicates = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        "copies IS NOT NULL"
    )
    keep_flags = (
        duplicates.groupBy("key", F.expr("key = first AS stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    flagged_df = join_by_document_key(docs, keep_flags.drop("count"))
    deduplicated_df = flagged_df.filter("stays").dropDuplicates(["key"])
    return unpack_document(
        flagged_df.filter("stays IS NULL").unionByName(deduplicated_df)
    )
