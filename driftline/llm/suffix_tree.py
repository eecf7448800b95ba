"""Training and scoring of a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996) on Spark.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended to each text.

- The root is a unigram model over the full vocabulary, with add-one smoothing:
  ``(count + 1) / (tokens + distinct words + 1)``. Unknown words have a count of 0.
- An n-gram is *frequent* if it occurs at least ``min_count`` times, regardless of corpus size. Each order is counted
  exactly in one pass over all training text, considering only n-grams whose prefix and suffix are both frequent.
  The tree grows with the corpus, so it is stored as one table per order and joined to the texts.
- A context's frequent continuations use discounted counts, smoothed towards the parent context (the context without
  its first word). The remaining probability mass backs off to the parent's distribution over all other words.
- A context is retained if its distribution diverges enough from its parent's, or if a longer context depends on it.
  Each token is predicted from the longest retained suffix of the preceding words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.sequences import NgramWalker, bucket_count, with_keys
from driftline.operators.lookup import LookupTable
from driftline.runtime import (
    briefly_staged,
    stage_to_parquet,
    get_parallelism,
    union_all,
)

# A corpus large enough to saturate all cores is scored in this many sequential batches to save scratch space.
_PORTIONS = 2


@dataclass(frozen=True)
class TreeSettings:
    """Suffix tree hyperparameters.

    ``min_divergence`` is the number of nats a context must save on the training text per frequent continuation.
    ``prior_weight`` is the pseudo-count given to the parent's distribution.
    ``min_share`` is the minimum frequency of an n-gram as a fraction of all tokens; raise it for a smaller tree.
    """

    max_context: int = 3
    min_share: float = 0.0
    min_count: int = 4
    min_divergence: float = 2.0
    discount: float = 0.75
    prior_weight: float = 32.0


class _Level(NamedTuple):
    """The n-grams of one order, with the number of frequent ones overall and in the largest bucket."""

    table: DataFrame
    size: int
    width: int

    @classmethod
    def measured(cls, table: DataFrame, min_count: int) -> _Level:
        bucket_sizes = table.filter(F.col("n") >= min_count).groupBy("bucket").count()
        return cls(
            table,
            *(
                value or 0
                for value in bucket_sizes.agg(F.sum("count"), F.max("count")).first()
            ),
        )


def _with_smoothed_probabilities(
    counts: DataFrame, lower_order: _Level, settings: TreeSettings
) -> DataFrame:
    """Add each n-gram's context count (``seen``) and the ``own`` and ``parent`` probabilities of its last word.

    An n-gram has one context and one suffix, so neither join fans out. The count of a context or suffix bounds the
    number of n-grams sharing it, which identifies hot keys. Buckets and keys are dropped, as they derive from the ids.
    """
    frequent = lower_order.table.filter("id >= 0")
    parents = LookupTable(
        frequent.selectExpr("id AS suffix", "own AS parent", "n AS suffix_count"),
        lower_order.size,
    )
    contexts = LookupTable(
        frequent.selectExpr("id AS context", "n AS seen"), lower_order.size
    )
    smoothed_count = (
        F.col("n") - settings.discount + settings.prior_weight * F.col("parent")
    )
    with_parent = parents.join_salted(
        counts.drop("bucket", "key"), ["suffix"], counted_in="suffix_count"
    )
    joined = contexts.join_salted(
        with_parent.drop("suffix_count"), ["context"], counted_in="seen"
    )
    return joined.withColumn(
        "own", smoothed_count / (F.col("seen") + settings.prior_weight)
    )


def _select_retained_contexts(ngrams: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each ``context`` retained after pruning, with its log10 backoff weight as ``other_gain``."""
    contexts = ngrams.groupBy("context", "seen").agg(
        F.expr("count(*) AS listed"),
        F.expr("1 - sum(own) AS own_rest"),
        F.expr("(1 - sum(own)) / (1 - sum(parent)) AS other_ratio"),
        F.expr("sum(own * ln(own / parent)) AS listed_divergence"),
    )
    nats_saved = F.expr("seen * (listed_divergence + own_rest * ln(other_ratio))")
    required = (
        ngrams.filter("next_gain IS NOT NULL")
        .selectExpr("suffix AS context", "true AS needed")
        .distinct()
    )
    candidates = contexts.join(required.hint("merge"), "context", "left")
    retained = candidates.filter(
        (nats_saved >= settings.min_divergence * F.col("listed")) | F.col("needed")
    )
    return retained.selectExpr("context", "log10(other_ratio) AS other_gain")


def _with_gains(
    levels: Sequence[_Level], num_buckets: int, settings: TreeSettings
) -> list[_Level]:
    """Prune contexts, longest first, and add ``gain``, each n-gram's contribution to a text's log10 probability.

    A retained context contributes its log backoff weight, which a frequent continuation replaces with its own log
    ratio to the parent. Summed over all orders, the gains convert the root's score to the longest retained suffix's.
    """
    gain_tables = []
    ngrams = levels[-1].table.withColumn("next_gain", F.lit(None).cast("double"))
    gain_expr = "coalesce(next_gain, 0) + coalesce(own_gain - other_gain, 0) AS gain"
    for depth in reversed(range(1, len(levels))):
        retained = LookupTable.measured(_select_retained_contexts(ngrams, settings))
        projected = ngrams.selectExpr(
            "id", "context", "suffix", "next_gain", "log10(own / parent) AS own_gain"
        )
        keyed = with_keys(
            retained.join(projected, ["context"], "left"),
            num_buckets,
            levels[depth - 1].width,
        )
        gain_tables.append(
            stage_to_parquet(keyed.selectExpr("bucket", "key", "id", gain_expr))
        )
        contexts = retained.table.selectExpr("context AS id", "other_gain AS next_gain")
        ngrams = levels[depth - 1].table.join(contexts.hint("merge"), "id", "left")
    unigrams = stage_to_parquet(
        ngrams.selectExpr(
            "bucket", "key", "greatest(id, -1) AS id", "n", "nvl(next_gain, 0) AS gain"
        )
    )
    gain_tables.append(
        unigrams.selectExpr("*", "1D AS n_known", "log10(n + 1) AS log_counts")
    )
    return [
        level._replace(table=table)
        for level, table in zip(levels, reversed(gain_tables), strict=True)
    ]


@dataclass(frozen=True)
class SuffixTree:
    """A trained suffix tree: the full unigram table, followed by one table of frequent n-grams per order."""

    train_tokens: int
    distinct_words: int
    buckets: int
    levels: list[_Level]

    @classmethod
    def learn(
        cls, docs: DataFrame, settings: TreeSettings = TreeSettings()
    ) -> SuffixTree:
        """Train on all rows, including duplicates. A null or empty text counts as a single end token."""
        num_buckets = bucket_count(docs)
        with ExitStack() as stack:
            with closing(
                NgramWalker(docs.selectExpr("0 AS doc_id", "text"), num_buckets)
            ) as walker:
                unigrams = stack.enter_context(briefly_staged(walker.counts(1)))
                vocab_size, num_tokens = unigrams.agg(
                    F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
                ).first()
                min_count = max(
                    settings.min_count, math.ceil(settings.min_share * num_tokens)
                )
                # Rare words cannot occur in a frequent n-gram, so flag them for the walker with a negative id.
                ids = F.expr(f"if(n >= {min_count}, id, -1 - id)")
                root = unigrams.withColumns(
                    {"id": ids, "own": (F.col("n") + 1) / (num_tokens + vocab_size + 1)}
                )
                levels = [_Level.measured(root, min_count)]
                while len(levels) <= settings.max_context:
                    walker.lengthen(
                        levels[-1].table.filter("id >= 0"), levels[-1].width
                    )
                    with briefly_staged(walker.counts(min_count)) as counts:
                        if not (level := _Level.measured(counts, min_count)).size:
                            break
                        smoothed = stack.enter_context(
                            briefly_staged(
                                _with_smoothed_probabilities(
                                    counts, levels[-1], settings
                                )
                            )
                        )
                    levels.append(
                        level._replace(
                            table=with_keys(smoothed, num_buckets, levels[-1].width)
                        )
                    )
            return cls(
                num_tokens,
                vocab_size,
                num_buckets,
                _with_gains(levels, num_buckets, settings),
            )

    def _totals(self, docs: DataFrame, num_salts: int) -> DataFrame:
        sum_columns = ["n_known", "log_counts", "gain"]
        with closing(NgramWalker(docs, self.buckets, num_salts)) as walker:
            for level in self.levels[:-1]:
                walker.lengthen(level.table, level.width, sum_columns)
                sum_columns = ["gain"]
            return stage_to_parquet(walker.totals(self.levels[-1].table, sum_columns))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and log10 probabilities ``base_score`` and ``score`` per row.

        ``base_score`` uses only the unigram model. A null or empty text is scored as a single end token. A tree
        trained on empty input treats every token as unknown and scores every text as 0.
        """
        num_buckets = bucket_count(docs)
        num_batches = (
            _PORTIONS if num_buckets > get_parallelism(docs.sparkSession) else 1
        )
        batch_id = F.pmod(F.hash("doc_id", "text"), F.lit(num_batches))
        num_salts = math.ceil(num_buckets / num_batches / self.buckets)
        totals = union_all(
            [
                self._totals(docs.filter(batch_id == i), num_salts)
                for i in range(num_batches)
            ]
        )

        base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
            self.train_tokens + self.distinct_words + 1
        )
        scores = base_score.alias("base_score"), (base_score + F.col("gain")).alias(
            "score"
        )
        return totals.select(
            "doc_id", "n_tokens", F.col("n_known").cast("long"), *scores
        )
