"""Tests for line deduplication by winnowing over line hashes."""

import random
from collections import Counter

import pytest

from driftline.llm import queries
from driftline.llm.line_dedup import drop_repeated_lines, with_lines_deduplicated
from driftline.llm.specifications import DEDUPLICATED_LINES_SQL
from driftline.operators import lookup
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records


def reference_deduplicate_lines(rows, min_lines, min_words):
    """Remove duplicate runs of lines by comparing runs of every length, in corpus order."""
    seen = set()
    for doc_id, text in rows:
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.split()]
        for start in range(len(nonblank_indices)):
            for stop in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(lines[i] for i in nonblank_indices[start:stop])
                if run in seen and (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                ):
                    removed.update(
                        range(nonblank_indices[start], nonblank_indices[stop - 1] + 1)
                    )
                seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield {"doc_id": doc_id, "text": deduped_text, "removed_lines": sorted(removed)}


def test_sample_corpus_matches_sql(run, corpus_sql):
    expected = corpus_sql(DEDUPLICATED_LINES_SQL)
    assert 0 < sum(row["n_removed_lines"] > 0 for row in expected) < len(expected) / 3
    assert_same_rows(run(queries.winnowed_line_dedup), expected)


@pytest.mark.parametrize(
    ("run_lines", "run_words", "broadcast_bytes"),
    [(1, 50, 2**20), (3, 6, 0), (5, 9, 2**20)],
)
def test_winnowing_finds_every_duplicate_run(
    spark, monkeypatch, run_lines, run_words, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 10)
    rng = random.Random(run_lines)
    lines = ["", " ", *"abcd", " e f ", "g h i j", " k l m n o", " p q r s t u v"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(16)))) for n in range(200)]
    deduped_df = with_lines_deduplicated(
        make_documents_df(spark, rng.sample(rows, len(rows))), run_lines, run_words
    )
    assert_same_rows(
        collect_records(deduped_df),
        list(reference_deduplicate_lines(rows, run_lines, run_words)),
    )


def test_default_threshold_is_three_lines_or_fifty_words(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    cases = [
        (f"a\nb\nc\n{passage}\nd\n{short_passage}", None),
        (f"x\n{passage}\ny", "x\ny"),
        (f"z\n{short_passage}\na\nb", None),
        ("w\n\na\nb\n\nc\n\nv", "w\n\n\nv"),
        ("s\ns\ns\ns\ns", "s"),
    ]
    rows = collect_records(
        with_lines_deduplicated(
            make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
        )
    )
    assert {row["doc_id"]: row["text"] for row in rows} == {
        n: expected or text for n, (text, expected) in enumerate(cases)
    }


def test_match_extends_in_both_directions_regardless_of_fingerprint_position(spark):
    passages = [[f"line {i} of {size}" for i in range(size)] for size in range(3, 40)]
    texts = [
        "\n".join([f"{copy} opens {len(passage)}", *passage, f"{copy} ends"])
        for copy in "ab"
        for passage in passages
    ]
    rows = collect_records(
        with_lines_deduplicated(
            make_documents_df(spark, list(enumerate(texts)))
        ).orderBy("doc_id")
    )
    expected = [[] for _ in passages] + [
        list(range(1, len(passage) + 1)) for passage in passages
    ]
    assert [row["removed_lines"] for row in rows] == expected


def test_handles_edge_case_rows(spark):
    duplicates = [(9, LONG_TEXT + "\nnew"), (None, LONG_TEXT)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, duplicates + EDGE_CASE_ROWS)
    )
    rows = collect_records(with_lines_deduplicated(docs_df))
    retained_rows = collect_records(drop_repeated_lines(docs_df))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        [(9, "new"), (None, ""), *EDGE_CASE_ROWS]
    )
    assert Counter((row["doc_id"], row["text"]) for row in retained_rows) == Counter(
        [(9, "new"), *EDGE_CASE_ROWS]
    )
    assert_input_columns_preserved(rows, "removed_lines")
    assert_input_columns_preserved(retained_rows)


def test_documents_with_same_id_keep_one_copy_of_duplicate_run(spark):
    rows = collect_records(
        with_lines_deduplicated(
            make_documents_df(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
        )
    )
    assert sorted(row["removed_lines"] for row in rows) == [[], [0, 1, 2]]
