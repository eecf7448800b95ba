"""Skew-resistant joins between a large DataFrame and a lookup table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from driftline.runtime import checkpoint_dataframe, get_parallelism

# Lookup tables are broadcast if their estimated hash table size is within this limit.
BROADCAST_BYTES = 32 * 2**20

# Spark's memory cost per row field and per hash table entry.
_SLOT_BYTES = 8
_ENTRY_BYTES = 48

# Salted joins split a hot key into buckets of about this many rows, capped at enough buckets to keep all cores busy.
ROWS_PER_SALT = 250_000
_SALTS_PER_SLOT = 16

# Maximum number of hot keys whose salt counts are broadcast. All other keys are joined unsalted.
_SALTED_KEYS = 10_000


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    """Estimate a value's size in memory, as an int for fixed-width types and a Column otherwise."""
    match kind:
        case StringType() | BinaryType():
            data_bytes = F.octet_length(value)
        case ArrayType():
            item_bytes = _estimate_value_bytes(F.get(value, 0), kind.elementType)
            total_bytes = F.aggregate(
                value,
                F.expr("0L"),
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            )
            data_bytes = (
                F.array_size(value) * F.expr(f"{item_bytes}L")
                if isinstance(item_bytes, int)
                else total_bytes
            )
        case MapType():
            entry_type = (
                StructType().add("key", kind.keyType).add("value", kind.valueType)
            )
            return _estimate_value_bytes(F.map_entries(value), ArrayType(entry_type))
        case StructType():
            return _SLOT_BYTES + sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            )
        case _:
            return _SLOT_BYTES
    return 2 * _SLOT_BYTES + F.coalesce(data_bytes, F.expr("0L"))


def _repartition_and_join(
    df: DataFrame, table: DataFrame, key: Sequence[str], how: str, num_partitions: int
) -> DataFrame:
    """Run ``df.join(table, key, how)`` with the given partition count. The table's key types must match or be wider.

    Spark reshuffles both sides for an equi-join on floating-point keys. To avoid that, this joins on a hash of the
    key and compares the key itself with a range predicate to rule out hash collisions.
    """
    digest = F.xxhash64(
        *[F.col(name).cast(table.schema[name].dataType) for name in key]
    )
    left, right = (
        side.withColumn("key_digest", digest).repartition(num_partitions, "key_digest")
        for side in (df, table)
    )
    aliases = {name: f"listed_{name}" for name in (*key, "key_digest")}
    same_digest = F.col("key_digest") == F.col("listed_key_digest")
    same_key = [
        F.col(name).between(F.col(aliases[name]), F.col(aliases[name])) for name in key
    ]
    joined = left.hint("merge").join(
        right.withColumnsRenamed(aliases), [same_digest, *same_key], how
    )
    return joined.select(*key, *joined.drop(*aliases, *aliases.values()).columns)


@dataclass(frozen=True)
class LookupTable:
    """A table with few rows per key, together with an upper bound on its row count."""

    table: DataFrame
    max_rows: int

    @classmethod
    def measured(cls, table: DataFrame) -> LookupTable:
        """Checkpoint the table and wrap it with its exact row count."""
        checkpointed = checkpoint_dataframe(table)
        return cls(checkpointed, checkpointed.count())

    @cached_property
    def max_bytes(self) -> int:
        """The estimated hash table size. Measuring variable-length columns requires a table scan."""
        row_bytes = _ENTRY_BYTES + _estimate_value_bytes(
            F.struct("*"), self.table.schema
        )
        if isinstance(row_bytes, int):
            return self.max_rows * row_bytes
        return self.max_rows and (self.table.agg(F.sum(row_bytes)).first()[0] or 0)

    @property
    def fits_broadcast(self) -> bool:
        return (
            self.max_rows * _ENTRY_BYTES <= BROADCAST_BYTES
            and self.max_bytes <= BROADCAST_BYTES
        )

    def join_even(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Inner join a DataFrame that is known to have no hot keys, skipping skew detection."""
        return df.join(
            self.table.hint("broadcast" if self.fits_broadcast else "merge"), list(key)
        )

    def join(
        self,
        df: DataFrame,
        key: Sequence[str],
        how: str = "inner",
        *,
        counted_in: str = "",
        rows_per_task: int = 0,
    ) -> DataFrame:
        """Run a skew-resistant ``df.join(table, key, how)``. Supports inner, left, semi and anti joins.

        A small table is broadcast to avoid shuffling ``df``. Otherwise hot keys are salted, and only their lookup
        rows are replicated to every salt. If the table already has a column with each key's row count in ``df``,
        pass its name as ``counted_in`` to save a scan.

        ``rows_per_task`` raises the shuffle partition count when the session's setting would exceed that target.
        """
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), list(key), how)
        return self.join_salted(
            df, key, how, counted_in=counted_in, rows_per_task=rows_per_task
        )

    def join_salted(
        self,
        df: DataFrame,
        key: Sequence[str],
        how: str = "inner",
        *,
        counted_in: str = "",
        rows_per_task: int = 0,
    ) -> DataFrame:
        """Like ``join``, but always use a salted shuffle join, regardless of table size."""
        key = list(key)
        counts = (
            self.table.selectExpr(*key, f"{counted_in} AS count")
            if counted_in
            else df.groupBy(key).count()
        )
        hot_keys = counts.filter(F.col("count") > ROWS_PER_SALT).orderBy(
            F.desc("count")
        )
        num_salts_expr = f"least(ceil(count / {ROWS_PER_SALT}), {_SALTS_PER_SLOT * get_parallelism(df.sparkSession)}) AS salts"
        salt_counts = checkpoint_dataframe(
            hot_keys.limit(_SALTED_KEYS).selectExpr(*key, num_salts_expr)
        )

        def with_salt(side: DataFrame, salt_expr: str) -> DataFrame:
            joined = side.join(F.broadcast(salt_counts), key, "left").fillna(
                1, ["salts"]
            )
            return joined.withColumn("salt", F.expr(salt_expr)).drop("salts")

        # Salting by partition also splits a key whose rows are all identical.
        salted_df = with_salt(df, "spark_partition_id() % salts")
        salted_lookup = with_salt(self.table, "explode(sequence(0, salts - 1))")
        if rows_per_task:
            num_partitions = math.ceil(
                (counts.agg(F.sum("count")).first()[0] or 0) / rows_per_task
            )
            if num_partitions > int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            ):
                return _repartition_and_join(
                    salted_df, salted_lookup, [*key, "salt"], how, num_partitions
                ).drop("salt")
        return (
            salted_df.hint("merge")
            .join(salted_lookup, [*key, "salt"], how)
            .drop("salt")
        )
