"""Spatiotemporal join that matches each probe to the in-range event closest in time.

Events are bucketed by space and time, and each probe is joined only to the buckets that overlap its search range.
Joining a dense bucket directly would pair every nearby probe with every event from a high-volume mooring. Dense
buckets are instead split recursively, and each probe keeps only the sub-buckets that could contain its match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.functions.geo import AXES, km_to_chord, great_circle_km, unit_vector
from driftline.functions.times import MICROS_PER_SECOND
from driftline.operators.lookup import LookupTable
from driftline.runtime import checkpoint_dataframe, union_all

DENSE_BUCKET_THRESHOLD = 512

# Number of sub-buckets per dimension in each split.
_SPLIT_FACTORS = {"x": 4, "y": 4, "z": 4, "t": 32}
# Relative tolerance applied to search ranges wherever floating-point error could drop a match.
_TOLERANCE = 1e-6


def _select_spacetime_columns(
    df: DataFrame, prefix: str, key: str, time_col: str
) -> DataFrame:
    columns = {
        f"{prefix}id": F.col(key),
        f"{prefix}t": F.unix_micros(time_col),
        **unit_vector(prefix),
    }
    return df.select([column.alias(name) for name, column in columns.items()])


def _bucket_id(widths: dict[str, float], *parent_cols: str) -> Column:
    return F.xxhash64(
        *parent_cols,
        *[F.floor(F.col(f"event_{dim}") / width) for dim, width in widths.items()],
    )


def _explode_search_buckets(probes: DataFrame, widths: dict[str, float]) -> DataFrame:
    """Explode probes to the buckets in range: two per dimension, since a bucket spans twice the search radius."""
    corners = probes.withColumn(
        "corner", F.expr(f"explode(sequence(0, {2 ** len(widths) - 1}))")
    )
    indexes = [
        F.floor(F.col(f"probe_{dim}") / width - 0.5) + F.expr(f"getbit(corner, {bit})")
        for bit, (dim, width) in enumerate(widths.items())
    ]
    return corners.select(*probes.columns, F.xxhash64(*indexes).alias("box"))


def _refine_candidate_buckets(
    probe_buckets: DataFrame, events: DataFrame, max_chord: float, max_micros: int
) -> DataFrame:
    """Replace each probe's buckets with their sub-buckets, pruning by the bounding box of the events in each.

    A sub-bucket entirely within the search radius guarantees a candidate at its first and last timestamps, with a known
    key if they are equal. Sub-buckets that are out of range or cannot beat the best such upper bound are pruned.
    """
    extents = events.groupBy("box", "part").agg(
        *[
            F.expr(f"{agg}(event_{dim}) AS {agg}_{dim}")
            for dim in (*_SPLIT_FACTORS, "id")
            for agg in ("min", "max")
        ]
    )
    min_gaps = {
        dim: f"greatest(min_{dim} - probe_{dim}, probe_{dim} - max_{dim}, 0)"
        for dim in _SPLIT_FACTORS
    }
    max_gaps = {
        dim: f"greatest(max_{dim} - probe_{dim}, probe_{dim} - min_{dim})"
        for dim in AXES
    }
    min_sq_dist, max_sq_dist = (
        F.expr(" + ".join(f"pow({gaps[axis]}, 2)" for axis in AXES))
        for gaps in (min_gaps, max_gaps)
    )
    in_range = (min_sq_dist <= (max_chord * (1 + _TOLERANCE)) ** 2) & F.expr(
        f"{min_gaps['t']} <= {max_micros}"
    )
    pairs = LookupTable.measured(extents).join(probe_buckets, ["box"]).filter(in_range)

    lower_bound = f"struct({min_gaps['t']} AS gap, min_id AS id)"
    upper_bound = "struct(least(abs(min_t - probe_t), abs(max_t - probe_t)) AS gap, if(min_t = max_t, min_id, max_id) AS id)"
    fully_in_radius = pairs.filter(max_sq_dist <= (max_chord * (1 - _TOLERANCE)) ** 2)
    best_bounds = fully_in_radius.groupBy("probe_id").agg(
        F.expr(f"min({upper_bound}) AS proven")
    )
    candidates = pairs.join(best_bounds, "probe_id", "left").filter(
        f"proven IS NULL OR {lower_bound} <= proven"
    )
    return candidates.withColumn("box", F.col("part")).select(probe_buckets.columns)


def _assign_event_sub_buckets(events: DataFrame, widths: dict[str, float]) -> DataFrame:
    """Deduplicate events by position and time, as only the smallest key can match, and add the sub-bucket ``part``."""
    deduped = events.groupBy("box", *[f"event_{dim}" for dim in widths]).agg(
        F.min("event_id").alias("event_id")
    )
    return deduped.withColumn("part", _bucket_id(widths, "box"))


def match_nearest_in_time(
    probes: DataFrame,
    probe_key: str,
    probe_time: str,
    events: DataFrame,
    event_key: str,
    event_time: str,
    *,
    max_km: float,
    max_seconds: int,
    crowded_events: int = DENSE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return one row per matched probe, with both keys, ``offset_micros`` (event minus probe) and ``distance_km``.

    Both inputs must have ``latitude`` and ``longitude``. Both limits are inclusive, and ties in time are broken by the
    smallest event key.
    """
    max_chord = km_to_chord(max_km)
    max_micros = max_seconds * MICROS_PER_SECOND
    widths = {
        dim: 2 * (1 + _TOLERANCE) * (max_micros if dim == "t" else max_chord)
        for dim in _SPLIT_FACTORS
    }
    probe_buckets = _explode_search_buckets(
        _select_spacetime_columns(probes, "probe_", probe_key, probe_time), widths
    )
    bucketed_events = _select_spacetime_columns(
        events, "event_", event_key, event_time
    ).withColumn("box", _bucket_id(widths))

    candidates = []
    while True:
        bucket_counts = checkpoint_dataframe(bucketed_events.groupBy("box").count())
        is_dense = F.col("count") > crowded_events
        event_count, dense_count = bucket_counts.agg(
            F.expr("coalesce(sum(count), 0)"), F.count_if(is_dense)
        ).first()
        if not dense_count or widths["t"] < 1:
            candidates.append(
                LookupTable(bucketed_events, event_count).join(probe_buckets, ["box"])
            )
            break
        dense_buckets = LookupTable(bucket_counts.filter(is_dense), dense_count)
        candidates.append(
            LookupTable(
                dense_buckets.join(bucketed_events, ["box"], "left_anti"), event_count
            ).join(probe_buckets, ["box"])
        )
        widths = {dim: width / _SPLIT_FACTORS[dim] for dim, width in widths.items()}
        split_events = checkpoint_dataframe(
            _assign_event_sub_buckets(
                dense_buckets.join(bucketed_events, ["box"], "left_semi"), widths
            )
        )
        probe_buckets = checkpoint_dataframe(
            _refine_candidate_buckets(
                probe_buckets, split_events, max_chord, max_micros
            )
        )
        bucketed_events = split_events.drop("box").withColumnRenamed("part", "box")

    pairs = union_all(candidates).select(
        F.col("probe_id").alias(probe_key),
        F.expr("abs(event_t - probe_t)").alias("gap"),
        F.col("event_id").alias(event_key),
        F.expr("event_t - probe_t").alias("offset_micros"),
        great_circle_km("probe_", "event_").alias("distance_km"),
    )
    in_range = pairs.filter(
        (F.col("gap") <= max_micros) & (F.col("distance_km") <= max_km)
    )
    best = F.min(F.struct("gap", event_key, "offset_micros", "distance_km")).alias(
        "best"
    )
    return in_range.groupBy(probe_key).agg(best).select(probe_key, "best.*").drop("gap")
