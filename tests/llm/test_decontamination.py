"""Tests for benchmark decontamination. The benchmark items and documents are synthetic."""

import re
from collections import Counter, defaultdict

import pytest

from driftline.llm import queries
from driftline.llm.decontamination import (
    drop_contaminated,
    remove_benchmark_spans,
    with_contamination,
)
from driftline.llm.specifications import BENCHMARK_CONTAMINATION_SQL
from driftline.operators import lookup
from driftline.runtime import create_literal_dataframe
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, select_fields, collect_records

QUESTION = generate_text("question", 30)
QUESTION_NGRAM = " ".join(QUESTION.split()[5:18])
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, f"{QUESTION_NGRAM} and more"),
    (10, "Short ÉTÉ item"),
    (10, "Short ÉTÉ item"),
    (None, "item without id"),
    (11, None),
    (12, "?!"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (20, QUESTION.upper().replace(" ", ",\n")),
    (21, f"{generate_text(1, 247)} {QUESTION_NGRAM}"),
    (22, f"{generate_text(1, 248)} {QUESTION_NGRAM}"),
    (23, QUESTION_NGRAM.rpartition(" ")[0]),
    (24, "SHORT ÉTÉ item; short ÉTÉ item"),
    (25, "short été item, short ÉTÉ"),
    (26, f"{generate_text(2, 505)} {QUESTION} {LONG_TEXT} {QUESTION_NGRAM}"),
    (None, "an item without id"),
    *[(27, QUESTION_NGRAM)] * 3,
    (27, "zebra"),
]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_decontaminate(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if source_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(
                        str(source_id)
                        for source_id in source_ids
                        if source_id is not None
                    )
        record = {
            "doc_id": doc_id,
            "text": text,
            "n_words": len(words),
            "hit_words": sorted(hit_positions),
        }
        yield record | {
            "item_ids": sorted(matched_ids),
            "contaminated": bool(hit_positions)
            and 20 * len(hit_positions) >= len(words),
        }


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_literal_dataframe(spark, items, "item_id long, text string")
    )


def test_sample_corpus_matches_sql(run, corpus_sql):
    expected = corpus_sql(BENCHMARK_CONTAMINATION_SQL)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(run(queries.benchmark_contamination), expected)


@pytest.mark.parametrize(
    ("items", "broadcast_bytes"),
    [
        (BENCHMARK_ITEMS, 2**20),
        ([*BENCHMARK_ITEMS, (13, "Zebra!")], 2**20),
        (BENCHMARK_ITEMS, 1500),
        ([], 2**20),
    ],
)
def test_hits_match_reference_implementation(
    spark, monkeypatch, items, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rows = collect_records(
        with_contamination(
            with_conflicting_columns(make_documents_df(spark, ROWS)),
            benchmark(spark, items),
        )
    )
    expected = list(reference_decontaminate(ROWS, items))
    assert_same_rows(select_fields(rows, *expected[0]), expected)
    assert_input_columns_preserved(rows, "n_words", "hit_words")


def test_only_contaminated_documents_are_dropped(spark):
    rows = collect_records(
        drop_contaminated(
            with_conflicting_columns(make_documents_df(spark, ROWS)), benchmark(spark)
        )
    )
    dropped = Counter(ROWS) - Counter((row["doc_id"], row["text"]) for row in rows)
    assert [doc_id for doc_id, _ in dropped.elements()] == [
        20,
        21,
        24,
        None,
        27,
        27,
        27,
    ] and len(rows) == len(ROWS) - 7
    assert_input_columns_preserved(rows)


def test_removes_benchmark_spans_and_preserves_remaining_text(spark):
    cases = {
        f" (Before)  {QUESTION.upper()}.\nAfter É!": " (Before)  After É!",
        QUESTION_NGRAM: "",
        "Clean,  text": "Clean,  text",
    }
    docs_df = make_documents_df(spark, [*enumerate(cases, 100), *EDGE_CASE_ROWS])
    rows = collect_records(
        remove_benchmark_spans(with_conflicting_columns(docs_df), benchmark(spark))
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        [*enumerate(cases.values(), 100), *EDGE_CASE_ROWS]
    )
    assert_input_columns_preserved(rows)
