"""Tests for the pairwise quality ranker."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from driftline.llm import quality_ranking, queries
from driftline.llm.quality_ranking import (
    PASS_SCORE,
    SIGNALS,
    Ranker,
    fit_to_labels,
    fit_to_preferences,
    filter_by_quality,
    quality_scores,
    text_signals,
)
from driftline.runtime import create_literal_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    write_corpus_dir,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import index_by_key, collect_records

LABELS_SCHEMA = "doc_id long, quality int"
LENGTH_RANKER = Ranker(tuple(float(name == "log_words") for name in SIGNALS))

# Every fourth document is synthetic low-quality text.
MIXED_DOCS = [
    (
        n,
        (
            generate_text(n, 80 + n)
            if n % 4
            else generate_text(n, 80 + n).upper().replace(" ", "!! ")
        ),
    )
    for n in range(120)
]
MIXED_LABELS = [(n, int(n % 4 > 0)) for n in range(80)]


def test_held_out_documents_are_classified_accurately(run, sample_texts, sample_labels):
    scores = index_by_key(run(queries.pairwise_quality_scores), "doc_id")
    assert scores.keys() == sample_texts.keys()
    for doc_id, row in scores.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    eval_ids = [
        doc_id
        for doc_id, label in sample_labels.items()
        if label is not None and scores[doc_id]["held_out"]
    ]
    for label in (0, 1):
        predicted = [
            scores[doc_id]["predicted"]
            for doc_id in eval_ids
            if sample_labels[doc_id] == label
        ]
        assert predicted.count(label) > 0.9 * len(predicted)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    flipped_labels = [
        (n, label ^ (zlib.crc32(str(n).encode()) % 5 == 0)) for n, label in MIXED_LABELS
    ]
    corpus_dirs = (
        write_corpus_dir(tmp_path_factory.mktemp("corpus"), MIXED_DOCS, labels)
        for labels in (MIXED_LABELS, flipped_labels)
    )
    original_scores, flipped_scores = (
        index_by_key(
            collect_records(queries.pairwise_quality_scores(spark, corpus_dir)),
            "doc_id",
        )
        for corpus_dir in corpus_dirs
    )
    assert flipped_labels != MIXED_LABELS and original_scores == flipped_scores
    assert all(original_scores[n]["predicted"] == (n % 4 > 0) for n, _ in MIXED_DOCS)


def test_bradley_terry_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    signals = rng.normal(size=(500, len(SIGNALS)))
    true_weights = rng.normal(size=len(SIGNALS)) / 2
    a, b = rng.integers(500, size=(2, 100_000))
    a_wins = rng.random(len(a)) < 1 / (
        1 + np.exp((signals[b] - signals[a]) @ true_weights)
    )
    ranker = quality_ranking._fit_bradley_terry(
        signals, np.where(a_wins, a, b), np.where(a_wins, b, a)
    )
    assert ranker.weights == pytest.approx(true_weights, abs=0.04)


def test_preference_fit_generalizes_to_unseen_documents(spark):
    invalid_pairs = [(None, 1), (1, None), (999, 1)]
    pairs_df = create_literal_dataframe(
        spark,
        [(n + 1, n) for n in range(0, 60, 4)] + [(1, 8), (3, 56)] + invalid_pairs,
        "winner long, loser long",
    )
    docs_df = make_documents_df(spark, MIXED_DOCS)
    filtered_df = filter_by_quality(
        docs_df, fit_to_preferences(docs_df, pairs_df), reject_share=0.25
    )
    assert sorted(row["doc_id"] for row in collect_records(filtered_df)) == [
        n for n, _ in MIXED_DOCS if n % 4
    ]


@pytest.mark.parametrize(
    ("share", "least_words"), [(0.0, 1), (0.2, 3), (0.4, 3), (0.6, 4), (0.99, 7)]
)
def test_quantile_threshold_keeps_ties(spark, share, least_words):
    lengths = [1, 2, 3, 3, 3, 3, 4, 5, 6, 7]
    scores = collect_records(
        quality_scores(
            make_documents_df(spark, [(n, generate_text(0, n)) for n in lengths]),
            LENGTH_RANKER,
            share,
        )
    )
    for row in scores:
        odds = PASS_SCORE / (1 - PASS_SCORE) * row["doc_id"] / least_words
        assert row["score"] == pytest.approx(odds / (1 + odds)) and row["kept"] == (
            row["doc_id"] >= least_words
        )


def test_handles_edge_case_rows(spark):
    scores = collect_records(
        quality_scores(make_edge_case_documents_df(spark), LENGTH_RANKER)
    )
    expected = [
        (doc_id, math.log(n) if (n := len((text or "").encode().split())) else None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter((row["doc_id"], row["strength"]) for row in scores) == Counter(
        expected
    )
    assert all(
        (row["score"], row["kept"]) == (0, False)
        for row in scores
        if row["strength"] is None
    )

    filtered_rows = collect_records(
        filter_by_quality(make_edge_case_documents_df(spark), LENGTH_RANKER)
    )
    assert Counter((row["doc_id"], row["text"]) for row in filtered_rows) == Counter(
        row for row in EDGE_CASE_ROWS if (row[1] or "").strip()
    )
    assert_input_columns_preserved(filtered_rows)


def test_fit_ignores_invalid_labels(spark):
    docs_df = make_documents_df(spark, [*MIXED_DOCS, (200, None), (None, "no id")])
    invalid_labels = [
        (100, 0),
        (100, 1),
        (101, None),
        (None, 0),
        (102, 7),
        (999, 0),
        (200, 0),
        MIXED_LABELS[0],
    ]
    clean_ranker, dirty_ranker = (
        fit_to_labels(
            docs_df,
            create_literal_dataframe(spark, MIXED_LABELS + extra_labels, LABELS_SCHEMA),
        )
        for extra_labels in ([], invalid_labels)
    )
    assert clean_ranker == dirty_ranker != Ranker()


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, labels):
    docs_df = make_documents_df(spark, MIXED_DOCS)
    scores = collect_records(
        quality_scores(
            docs_df,
            fit_to_labels(
                docs_df, create_literal_dataframe(spark, labels, LABELS_SCHEMA)
            ),
        )
    )
    assert {(row["score"], row["kept"]) for row in scores} == {(PASS_SCORE, True)}


def test_fit_respects_document_limit(spark, monkeypatch):
    request_sizes = []
    signals_by_id = quality_ranking._signals_by_id
    monkeypatch.setattr(
        quality_ranking,
        "_signals_by_id",
        lambda docs_df, ids: request_sizes.append(len(ids))
        or signals_by_id(docs_df, ids),
    )
    fit_to_labels(
        make_documents_df(spark, MIXED_DOCS),
        spark.range(5000).selectExpr("id AS doc_id", "id % 2 AS quality"),
        30,
    )
    assert request_sizes == [30]


def test_signals_include_end_of_long_text():
    text = generate_text(0, 50_000).encode()
    assert len(text_signals(text)) == len(SIGNALS) and text_signals(
        text + b" a"
    ) != text_signals(text + b" #")
