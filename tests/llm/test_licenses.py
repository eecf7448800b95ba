"""Tests for license detection, using synthetic documents that embed public license text."""

import random
import re

import pytest

from driftline.llm import queries
from driftline.llm.license_templates import TEMPLATES, Template
from driftline.llm.licenses import LicenseIndex, with_licenses
from driftline.llm.specifications import LICENSE_NAMES_SQL
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, select_fields, collect_records

INDEX = LicenseIndex()
LICENSE_TEXTS = {
    template.name: re.sub(r"[\[\]]", "", template.text) for template in TEMPLATES
}


def split_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())


def scan_license_coverage(text):
    return {name: coverage for _, name, _, coverage in INDEX.scan(text.encode())[1]}


def reference_matches(words):
    """Yield (start, template name) matches by checking every template at every position."""

    def occurs_near(phrase, expected_pos, tolerance):
        return any(
            words[pos : pos + len(phrase)] == phrase
            for pos in range(
                max(expected_pos - tolerance, 0), expected_pos + tolerance + 1
            )
        )

    for template in TEMPLATES:
        template_words = split_words(template.text)
        key_phrases = [
            (len(split_words(template.text[: m.start()])), split_words(m[0]))
            for m in re.finditer(r"\[.*?\]", template.text)
        ]
        for start in (
            pos for pos, word in enumerate(words) if word == key_phrases[0][1][0]
        ):
            offset = start - key_phrases[0][0]
            has_key_phrases = all(
                occurs_near(phrase, offset + pos, 4) for pos, phrase in key_phrases
            )
            if has_key_phrases and occurs_near(key_phrases[0][1], start, 0):
                matched_idf = sum(
                    INDEX.idf[word]
                    for pos, word in enumerate(template_words)
                    if occurs_near([word], offset + pos, 4)
                )
                if matched_idf >= 0.7 * sum(INDEX.idf[word] for word in template_words):
                    yield start, template.name


def test_license_names_match_sql(run, corpus_sql):
    expected = corpus_sql(LICENSE_NAMES_SQL)
    assert any(row["n_base"] for row in expected)
    assert_same_rows(select_fields(run(queries.license_scan), *expected[0]), expected)


def test_sample_corpus_labels_extend_base_labels(run, sample_texts):
    for row in run(queries.license_scan):
        labels = set(row["labels"].split(",")) - {""}
        assert set(row["base_labels"].split(",")) - {""} <= labels and row[
            "score"
        ] == bool(labels)
        assert ("cc-by-nc" in labels) == (
            b" cc by nc 4 0" in b" ".join(split_words(sample_texts[row["doc_id"]]))
        )


@pytest.mark.parametrize("name", LICENSE_TEXTS)
def test_detects_each_template_in_a_code_comment(name):
    comment = LICENSE_TEXTS[name].upper().replace(" ", "\n * ")
    assert (
        scan_license_coverage(
            f"{generate_text(1, 30)}\n/* {comment} */\n{generate_text(2, 30)}"
        )[name]
        == 1
    )


def test_edits_lower_the_coverage_but_key_phrases_are_mandatory():
    grant = LICENSE_TEXTS["mit-grant"]
    assert (
        0.7
        < scan_license_coverage(grant.replace("any person", "each and every user"))[
            "mit-grant"
        ]
        < 1
    )
    assert not scan_license_coverage(
        grant.replace("without restriction", "with restriction, not without")
    )
    assert not scan_license_coverage(
        f"Permission is hereby granted, free of charge, {generate_text(3, 20)} without restriction"
    )
    assert not scan_license_coverage(
        "license MIT, public general license, an Apache helicopter license"
    )


def test_index_matches_reference_implementation():
    rng, n_matches = random.Random(5), 0
    for _ in range(300):
        words = split_words(
            " ".join(rng.choices(list(LICENSE_TEXTS.values())[:15], k=3))
        )
        for _ in range(rng.randrange(8)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = rng.choices(
                [b"other", *words], k=rng.randrange(4)
            )
        expected = sorted(reference_matches(words))
        assert sorted(match[:2] for match in INDEX.matches(words)) == expected
        n_matches += len(expected)
    assert n_matches > 300


def test_template_without_key_phrase_raises():
    with pytest.raises(ValueError, match="key phrase"):
        LicenseIndex([Template("vague", "vague", "use as you like")])


def test_reports_all_match_positions_in_long_text(spark):
    (row,) = collect_records(
        with_licenses(
            make_documents_df(
                spark, [(1, f"MIT license mit-LICENSE {LONG_TEXT} Apache_License")]
            )
        )
    )
    assert [(match["start"], match["label"]) for match in row["matches"]] == [
        (0, "mit"),
        (2, "mit"),
        (72_004, "apache"),
    ]
    assert (row["n_words"], row["labels"], row["score"]) == (
        72_006,
        ["apache", "mit"],
        1,
    )


def test_handles_edge_case_rows(spark):
    rows = collect_records(with_licenses(make_edge_case_documents_df(spark)))
    expected = [
        (doc_id, len(split_words(text or "")), [], [], 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert [
        (row["doc_id"], row["n_words"], row["matches"], row["labels"], row["score"])
        for row in rows
    ] == expected
    assert_input_columns_preserved(rows, "n_words", "matches", "labels", "score")
