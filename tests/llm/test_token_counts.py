"""Tests for token counting with the longest-match WordPiece automaton."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from driftline.llm import queries
from driftline.llm.token_counts import (
    WORD_PATTERN,
    WordPieceAutomaton,
    read_vocabulary,
    with_token_counts,
)
from driftline.llm.tokens import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    make_edge_case_documents_df,
)
from tests.support import assert_same_rows, select_fields, collect_records

UNKNOWN_TOKEN = "<no piece>"


@pytest.fixture(scope="module")
def pieces():
    return read_vocabulary(tokenizer_path(queries.PIECE_FILE))


@pytest.fixture(scope="module")
def plain_counts(pieces):
    """Return a function that computes reference counts with the tokenizers library's WordPiece model."""
    vocabulary = {
        piece: token_id for token_id, piece in enumerate([UNKNOWN_TOKEN, *pieces])
    }
    model = WordPiece(
        vocabulary, unk_token=UNKNOWN_TOKEN, max_input_chars_per_word=10**6
    )

    def count_tokens(doc_id, text):
        words = re.findall(WORD_PATTERN, text or "")
        tokens = [token.value for word in words for token in model.tokenize(word)]
        return {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_tokens": len(tokens),
            "n_unknown": tokens.count(UNKNOWN_TOKEN),
        }

    return count_tokens


def greedy_token_count(vocabulary, word, prefix=""):
    match_length = max(
        (
            length
            for length in range(1, len(word) + 1)
            if prefix + word[:length] in vocabulary
        ),
        default=0,
    )
    if match_length in (0, len(word)):
        return int(match_length > 0)
    remaining_count = greedy_token_count(vocabulary, word[match_length:], "##")
    return remaining_count and remaining_count + 1


def test_sample_corpus_counts_match_reference_wordpiece(
    run, sample_texts, plain_counts
):
    assert_same_rows(
        run(queries.word_piece_counts),
        [plain_counts(*row) for row in sample_texts.items()],
    )


_VOCABULARY_STRATEGY = st.sets(st.text("ab", min_size=1, max_size=5))


@settings(max_examples=500)
@given(
    _VOCABULARY_STRATEGY,
    _VOCABULARY_STRATEGY,
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=5),
)
def test_automaton_matches_greedy_longest_match(
    initial_pieces, continuation_pieces, words
):
    vocabulary = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    automaton = WordPieceAutomaton.of(vocabulary)
    assert [automaton.count(word) for word in words] == [
        greedy_token_count(vocabulary, word) for word in words
    ]


def test_failure_transition_can_emit_multiple_pieces():
    automaton = WordPieceAutomaton.of(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [
        automaton.count(word) for word in ("abcdz", "abcdx", "abcdy", "abcd", "##b")
    ] == [4, 1, 3, 0, 0]


def test_long_word_is_tokenized_in_single_pass():
    assert (
        WordPieceAutomaton.of(["a", "##a", "##" + "a" * 5000 + "b"]).count(
            "a" * 500_000
        )
        == 500_000
    )


def test_reads_vocabulary_from_text_file(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\nété\n", encoding="utf-8")
    assert read_vocabulary(str(tmp_path / "vocab.txt")) == ["un", "##able", "été"]


def test_handles_edge_case_rows(spark, pieces, plain_counts):
    rows = collect_records(
        with_token_counts(make_edge_case_documents_df(spark), pieces)
    )
    assert select_fields(rows, "doc_id", "n_words", "n_tokens", "n_unknown") == [
        plain_counts(*row) for row in EDGE_CASE_ROWS
    ]
    assert_input_columns_preserved(rows, "n_words", "n_tokens")
