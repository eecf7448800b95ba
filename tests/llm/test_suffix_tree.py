"""Tests for the probabilistic suffix tree."""

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from driftline.llm import corpus, queries
from driftline.llm.specifications import UNIGRAM_SCORES_SQL
from driftline.llm.suffix_tree import SuffixTree, TreeSettings
from driftline.operators import lookup
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    capture_executed_plans,
    select_fields,
    collect_records,
)

END_TOKEN = b""


def split_tokens(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


class ReferenceSuffixTree:
    """Dictionary-based reference implementation that counts every n-gram."""

    def __init__(self, texts, settings):
        self.settings, self.probability = settings, cache(self._probability)
        self.following = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.following[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.following.items()
        }
        min_count = max(settings.min_count, settings.min_share * self.totals[()])
        self.listed = {
            context: [word for word, n in counts.items() if n >= min_count]
            for context, counts in self.following.items()
        }
        divergent_contexts = [
            context
            for context in self.listed
            if context and self.listed[context] and self.diverges(context)
        ]
        self.retained = {
            (),
            *(
                context[start:]
                for context in divergent_contexts
                for start in range(len(context))
            ),
        }

    def steps(self, text):
        tokens = [END_TOKEN, *split_tokens(text)]
        return [
            (tuple(tokens[max(i - self.settings.max_context, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def _probability(self, context, word):
        counts = self.following[context]
        weight = self.settings.prior_weight
        if not context:
            return (counts[word] + 1) / (self.totals[()] + len(counts) + 1)
        parent_prob = self.probability(context[1:], word)
        if word in self.listed[context]:
            return (counts[word] - self.settings.discount + weight * parent_prob) / (
                self.totals[context] + weight
            )
        residual_mass, parent_residual_mass = self.rests(context)
        return parent_prob * residual_mass / parent_residual_mass

    def rests(self, context):
        return [
            1 - sum(self.probability(suffix, word) for word in self.listed[context])
            for suffix in (context, context[1:])
        ]

    def diverges(self, context):
        prob_pairs = [
            (self.probability(context, word), self.probability(context[1:], word))
            for word in self.listed[context]
        ]
        kl_divergence = sum(
            prob * math.log(prob / parent_prob)
            for prob, parent_prob in [*prob_pairs, self.rests(context)]
        )
        return self.totals[
            context
        ] * kl_divergence >= self.settings.min_divergence * len(prob_pairs)

    def state(self, history):
        return history if history in self.retained else self.state(history[1:])

    def row(self, doc_id, text):
        steps = self.steps(text)
        return {
            "doc_id": doc_id,
            "n_tokens": len(steps),
            "n_known": sum(token in self.following[()] for _, token in steps),
            "base_score": sum(
                math.log10(self.probability((), token)) for _, token in steps
            ),
            "score": sum(
                math.log10(self.probability(self.state(history), token))
                for history, token in steps
            ),
        }


def phrases(seed):
    """Generate synthetic text in which the word after 'of the' depends on the word before it."""
    rng = random.Random(seed)
    fixed_phrases = ["top of the hill", "end of the day", "Red wine", "red herring"]
    return " ".join(
        rng.choice([*fixed_phrases, generate_text(rng.random(), 2)])
        for _ in range(rng.randrange(12))
    )


def test_unigram_scores_match_sql(run, corpus_sql):
    expected = corpus_sql(UNIGRAM_SCORES_SQL)
    assert_same_rows(
        select_fields(run(queries.suffix_tree_scores), *expected[0]), expected
    )


def test_outperforms_unigram_baseline_on_held_out_documents(run):
    held_out = [row for row in run(queries.suffix_tree_scores) if row["held_out"]]
    assert all(row["score"] < 0 for row in held_out)
    assert sum(row["score"] > row["base_score"] for row in held_out) > 0.8 * len(
        held_out
    )


@pytest.mark.parametrize(
    "settings",
    [TreeSettings(), TreeSettings(max_context=5, min_share=0.004, min_divergence=0.5)],
)
def test_scores_match_reference_implementation(spark, monkeypatch, settings):
    monkeypatch.setattr(corpus, "SLICE_BYTES", 500)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    rows = [(n, phrases(n)) for n in range(400)]
    reference = ReferenceSuffixTree([text for _, text in rows[:300]], settings)
    assert (b"top", b"of", b"the") in reference.retained and (
        b"of",
        b"the",
        b"hill",
    ) not in reference.retained
    for context in reference.retained:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.following[()], b"unknown"]
        ) == pytest.approx(1)

    tree = SuffixTree.learn(make_documents_df(spark, rows[:300]), settings)
    assert_same_rows(
        collect_records(tree.score(make_documents_df(spark, rows))),
        [reference.row(*row) for row in rows],
    )


def test_learns_rare_phrase_among_millions_of_tokens(spark):
    rows = [(n, "north by northwest") for n in range(4)]
    filler_df = spark.range(10, 60).selectExpr(
        "id AS doc_id", "repeat('a b ', 50000) AS text"
    )
    tree = SuffixTree.learn(make_documents_df(spark, rows).union(filler_df))
    (scored_row,) = collect_records(tree.score(make_documents_df(spark, rows[:1])))
    assert tree.train_tokens > 5_000_000
    assert scored_row["score"] > scored_row["base_score"] + 15


def test_small_tree_scores_much_larger_corpus(spark, monkeypatch):
    monkeypatch.setattr("driftline.llm.sequences.BUCKET_BYTES", 500)
    rows = [(n, phrases(n)) for n in range(400)]
    reference = ReferenceSuffixTree([text for _, text in rows[:60]], TreeSettings())
    tree = SuffixTree.learn(make_documents_df(spark, rows[:60]))
    assert_same_rows(
        collect_records(tree.score(make_documents_df(spark, rows))),
        [reference.row(*row) for row in rows],
    )


def test_smoothing_skips_hot_key_count_and_prunes_redundant_columns(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 10)
    rows = [(n, phrases(n)) for n in range(100)]
    settings = TreeSettings(max_context=1)
    score_dfs = []
    docs_df = make_documents_df(spark, rows)
    reference = ReferenceSuffixTree([text for _, text in rows], settings)
    plans = capture_executed_plans(
        spark,
        lambda: score_dfs.append(SuffixTree.learn(docs_df, settings).score(docs_df))
        or score_dfs[0],
    )
    smoothing_plan = next(
        plan for plan in plans if re.search(r"Join \[suffix#\w+, salt#", plan)
    )
    assert not re.search(r"bucket#|key#", re.search(r"Project \[.*", smoothing_plan)[0])
    assert not re.search(r"keys=\[suffix#\w+\], functions=\[count", "".join(plans))
    assert_same_rows(
        collect_records(score_dfs[0]), [reference.row(*row) for row in rows]
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents_df(spark)
    reference = ReferenceSuffixTree(
        [text for _, text in EDGE_CASE_ROWS], TreeSettings()
    )
    assert_same_rows(
        collect_records(SuffixTree.learn(docs_df).score(docs_df)),
        [reference.row(*row) for row in EDGE_CASE_ROWS],
    )


def test_empty_training_corpus_yields_no_known_tokens(spark):
    scores_df = SuffixTree.learn(make_documents_df(spark, [])).score(
        make_documents_df(spark, [(1, "two words")])
    )
    assert collect_records(scores_df) == [
        {"doc_id": 1, "n_tokens": 3, "n_known": 0, "base_score": 0, "score": 0}
    ]
