"""Tests for word statistics and compression bands. The low-quality texts are synthetic."""

import base64
import random

import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from driftline.llm import queries
from driftline.llm.compression_bands import (
    QualityRules,
    fit_bands,
    with_quality_rules,
    word_statistics,
)
from driftline.llm.specifications import WORD_STATISTICS_SQL
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, index_by_key, select_fields, collect_records


def generate_random_text(n_words):
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


def generate_repetitive_text(n_words):
    return " ".join(f"{'x' * 40}{i}" for i in range(n_words))


def test_word_statistics_match_sql(run, corpus_sql):
    expected = corpus_sql(WORD_STATISTICS_SQL)
    assert_same_rows(
        select_fields(run(queries.compression_band_verdicts), *expected[0]), expected
    )


def test_default_bands_keep_all_high_quality_sample_documents(
    spark, data_dir, sample_labels
):
    rows = collect_records(
        with_quality_rules(queries.read_corpus_table(spark, data_dir))
    )
    high_quality_rows = [row for row in rows if sample_labels.get(row["doc_id"]) == 1]
    assert high_quality_rows and all(
        row["kept"] != row["base_failed"] for row in high_quality_rows
    )


def test_fitted_bands_reject_most_low_quality_documents_missed_by_word_rules(
    run, sample_labels
):
    passed = [
        row for row in run(queries.compression_band_verdicts) if not row["base_failed"]
    ]
    bad_kept, good_kept = (
        [row["kept"] for row in passed if sample_labels.get(row["doc_id"]) == label]
        for label in (0, 1)
    )
    assert sum(good_kept) > 0.995 * len(good_kept) and sum(bad_kept) < 0.5 * len(
        bad_kept
    )


def test_many_duplicates_do_not_narrow_fitted_bands(spark):
    texts = [generate_text(n, 300) for n in range(100)] + [generate_text(0, 300)] * 200
    padded = generate_text("padded", 300).replace(" ", "| ")[: len(texts[0])]
    docs_df = make_documents_df(spark, list(enumerate([padded, None, *texts])))
    assert with_quality_rules(docs_df).filter("NOT kept").count() == 1
    rejected_df = with_quality_rules(docs_df, fit_bands(docs_df)).filter("NOT kept")
    assert [(row.doc_id, row.reason) for row in rejected_df.collect()] == [
        (0, "repetitive"),
        (1, "too_short"),
    ]


@given(st.lists(st.sampled_from("abc"), max_size=30))
def test_counts_words_covered_by_repeated_trigrams(words):
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    covered = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for n in range(3)
    }
    assert word_statistics(" ".join(words).encode())[4] == len(covered)


def test_each_rule_reports_its_rejection_reason(spark):
    cases = [
        (None, generate_text(1, 50)),
        (None, generate_text(2, 5000)),
        ("too_short", generate_text(3, 49)),
        ("repeated_words", generate_text(4, 40) + " " + generate_text(4, 40)),
        ("repetitive", generate_repetitive_text(200)),
        ("incompressible", generate_random_text(300)),
        ("bad_chunks", f"{generate_repetitive_text(150)} {generate_random_text(300)}"),
    ]
    rows_by_id = index_by_key(
        collect_records(
            with_quality_rules(
                make_documents_df(
                    spark, [(n, text) for n, (_, text) in enumerate(cases)]
                )
            )
        ),
        "doc_id",
    )
    for doc_id, (reason, text) in enumerate(cases):
        assert (rows_by_id[doc_id]["reason"], rows_by_id[doc_id]["kept"]) == (
            reason,
            reason is None,
        )
        assert rows_by_id[doc_id]["ratio"] == pytest.approx(
            len(zstandard.compress(text.encode())) / len(text), abs=0.01
        )


def test_band_limits_depend_on_text_length():
    rules = QualityRules(bands=((100, 0.5, 1.0), (10_000, 0.1, 0.6)))
    limits = [limit for size in (1, 100, 1000, 10**9) for limit in rules.band(size)]
    assert limits == pytest.approx([0.5, 1.0, 0.5, 1.0, 0.3, 0.8, 0.1, 0.6])


@pytest.mark.parametrize(
    ("size", "chunks"), [(1023, 0), (1024, 1), (1025, 2), (2048, 2), (2049, 3)]
)
def test_chunks_cover_the_whole_text(size, chunks):
    assert QualityRules().measure(b"x" * size)[-3:] == (chunks, chunks, 0)


def test_handles_edge_case_rows(spark):
    rows = collect_records(
        with_quality_rules(
            make_edge_case_documents_df(spark),
            fit_bands(make_edge_case_documents_df(spark)),
        )
    )
    assert [(row["doc_id"], row["text"]) for row in rows] == EDGE_CASE_ROWS
    assert_input_columns_preserved(rows, "n_words", "kept")
    for row in rows:
        words = (row["text"] or "").encode().split()
        assert (row["n_words"], row["word_chars"]) == (
            len(words),
            len(b"".join(words).decode()),
        )
        assert row["kept"] == (len(words) >= 50) and (row["ratio"] is None) == (
            not row["text"]
        )
    assert rows[-1]["n_chunks"] == len(LONG_TEXT) // 1024 + 1
