"""Tests for tokenization, chunking and best-two-fit sequence packing."""

import json
import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftline.llm import queries
from driftline.llm.packing import best_two_fit, split_into_pieces, pack, pack_documents
from driftline.llm.tokens import Encoder, tokenizer_path
from driftline.runtime import create_literal_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    pack_token_ids,
    make_edge_case_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_records


@pytest.fixture(scope="module")
def encoder():
    return Encoder.from_file(tokenizer_path(queries.BPE_FILE), end_id=0)


def reference_chunks(ids, capacity):
    ends = range(len(ids), 0, -capacity)[::-1]
    return [
        (piece, max(end - capacity, 0), ids[max(end - capacity, 0) : end])
        for piece, end in enumerate(ends)
    ]


def reference_best_two_fit(sizes, capacity):
    remaining, bins = sorted(sizes, reverse=True), []
    while remaining:
        current_bin = []
        for size in list(remaining):
            if sum(current_bin) + size <= capacity:
                current_bin.append(size)
                remaining.remove(size)
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= capacity - sum(current_bin[:-1])
        ]
        if pairs and len(current_bin) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted(
                (
                    Counter(remaining)
                    - Counter(best_pair)
                    + Counter([current_bin.pop()])
                ).elements(),
                reverse=True,
            )
            current_bin += best_pair
        bins.append(current_bin)
    return bins


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row["offset"], row["length"] or 0)):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"] or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


_FRAGMENTS = [
    *"aZ1 \n\t.,'!é漢🙂  　\x85\x1c\x00\x7fя—",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.by_word
    assert encoder.encode(pa.array(["skipped", *texts])[1:]) == [
        pack_token_ids([*plain_ids(text), 0]) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding(encoder, tmp_path):
    prefix_space_config = json.loads(encoder.definition)
    prefix_space_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(prefix_space_config))
    for path in (tokenizer_path("word_bpe_49k.json"), str(tmp_path / "prefixed.json")):
        expected = (
            Tokenizer.from_file(path)
            .encode("Two  Words, été", add_special_tokens=False)
            .ids
        )
        assert Encoder.from_file(path, 9).encode(pa.array(["Two  Words, été"])) == [
            pack_token_ids([*expected, 9])
        ]


@given(st.lists(st.integers(0, 30), max_size=25))
def test_best_two_fit_matches_reference_implementation(sizes):
    bins = list(best_two_fit(sizes, 30))
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert [
        [sizes[item] for item in items] for items in bins
    ] == reference_best_two_fit(sizes, 30)


def test_pair_swap_reduces_bin_count():
    # First-fit decreasing alone needs three bins: 5+4, 4+3+2 and 2.
    sizes = [5, 4, 4, 3, 2, 2]
    assert [[sizes[item] for item in items] for items in best_two_fit(sizes, 10)] == [
        [5, 3, 2],
        [4, 4, 2],
    ]


def test_oversized_item_raises():
    with pytest.raises(ValueError, match="between 0 and 10"):
        list(best_two_fit([11], 10))


def test_sample_corpus_is_chunked_correctly_and_packed_efficiently(
    run, sample_texts, plain_ids
):
    rows = run(queries.best_two_fit_packing)
    expected = [
        (doc_id, piece, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, text in sample_texts.items()
        for piece, start, ids in reference_chunks([*plain_ids(text), 0], 2048)
    ]
    assert sorted(tuple(row.values())[:5] for row in rows) == expected
    assert validate_and_count_sequences(rows, 2048) <= math.ceil(
        1.01 * sum(row["length"] for row in rows) / 2048
    )


def test_identical_rows_are_distributed_across_pools(spark):
    pieces_df = with_conflicting_columns(
        create_literal_dataframe(
            spark, [(7,)] * 600 + [(None,), (0,), (21,)], "own long"
        )
    )
    rows = collect_records(
        pack(
            pieces_df.withColumn("length", pieces_df.own), capacity=21, pool_pieces=100
        )
    )
    assert len(rows) == 603 and 201 < validate_and_count_sequences(rows, 21) <= 208
    assert_input_columns_preserved(rows, "length", "offset")


def test_handles_edge_case_rows(spark, encoder, plain_ids):
    expected = [
        (doc_id, *piece)
        for doc_id, text in EDGE_CASE_ROWS
        for piece in reference_chunks([*plain_ids(text), 0], 64)
    ]
    pieces = collect_records(
        split_into_pieces(make_edge_case_documents_df(spark), encoder, 64)
    )
    actual = [
        (row["doc_id"], row["piece"], row["start"], row["length"], row["ids"])
        for row in pieces
    ]
    assert actual == [
        (doc_id, piece, start, len(ids), pack_token_ids(ids))
        for doc_id, piece, start, ids in expected
    ]

    unpacked = [
        (doc_id, row["ids"][4 * start : 4 * stop])
        for row in collect_records(
            pack_documents(make_edge_case_documents_df(spark), encoder, 64)
        )
        for doc_id, start, stop in zip(
            row["doc_ids"], row["offsets"], [*row["offsets"][1:], 64], strict=True
        )
    ]
    assert Counter(unpacked) == Counter(
        (doc_id, pack_token_ids(ids)) for doc_id, _, _, ids in expected
    )
