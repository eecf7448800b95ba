"""Text encoding with a ``tokenizers`` file. Token ids are packed as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftline.errors import MissingInputError
from driftline.llm.corpus import (
    to_binary_array,
    to_bytes_and_offsets,
    text_slices,
    text_or_empty,
)

ID_TYPE = np.dtype("<u4")

# Encoding needs about twice the working memory of other steps.
ENCODING_WEIGHT = 2

_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 150_000


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def encodable_text() -> Column:
    """Return the text column with invalid UTF-8 converted to replacement characters."""
    return F.make_valid_utf8(text_or_empty())


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, whose tokens never cross ``_word_boundaries``."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in unsupported_options)
        and all(token["special"] for token in definition["added_tokens"])
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets at which byte-level BPE always starts a new token, including the text boundaries.

    A word starts at a space before a visible character, or at punctuation after an ASCII letter. The lead bytes C2
    and E1 to E3 do not count as visible, because they can also start Unicode whitespace.
    """
    before, after = content[:-1], content[1:]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[: len(before)] = (
        (before == 0x20)
        & (after > 0x20)
        & (after != 0xC2)
        & ((after < 0xE1) | (after > 0xE3))
    )
    is_boundary[text_offsets - 1] = False
    lower = before | 0x20
    is_boundary[1 : len(content)] |= (
        (lower >= ord("a")) & (lower <= ord("z")) & (after > 0x20) & (after < ord("0"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _concatenate_words(words: pa.Array) -> list[str]:
    """Concatenate adjacent words wherever the word boundary is preserved, to reduce tokenizer calls."""
    content, offsets = to_bytes_and_offsets(words)
    # A lone space is only a boundary because of the word that follows it.
    can_merge = np.isin(offsets[1:-1], _word_boundaries(content, offsets[[0, -1]])) & (
        np.diff(offsets)[1:] > 1
    )
    can_merge[::_WORDS_PER_CALL] = False
    return (
        to_binary_array(content, np.delete(offsets, 1 + np.flatnonzero(can_merge)))
        .cast(pa.large_string())
        .to_pylist()
    )


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as token ids and appends ``end_id`` to each. Special token strings are treated as plain text.

    The tokenizer definition is serialized with the job, so only the driver needs the file.
    """

    definition: str
    end_id: int
    by_word: bool

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Encoder:
        definition = Path(path).read_text(encoding="utf-8")
        return cls(definition, end_id, _is_plain_byte_level_bpe(json.loads(definition)))

    def __getstate__(self) -> dict:
        # Pickling a tokenizer loses its special token setting, so each task loads its own.
        return asdict(self)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes

    @cached_property
    def _remembered(self) -> dict[str, pa.Array]:
        """Per-task cache of token ids for the first distinct words seen, which in practice cover the frequent ones."""
        return dict.fromkeys(("words", "ids"), pa.array([], pa.large_binary()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [np.array(self._ids(text.as_py()), ID_TYPE).tobytes() for text in texts],
            pa.large_binary(),
        )

    def _of_words(self, words: pa.Array) -> pa.Array:
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, _concatenate_words(words))), ID_TYPE
        )
        # Tokens cover each word byte for byte, so cumulative token lengths locate the end of each word's ids.
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), to_bytes_and_offsets(words)[1], "right"
        )
        return to_binary_array(ids, id_offsets * ID_TYPE.itemsize)

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        """Return the same ids as ``_whole``, running the tokenizer only on distinct, uncached words."""
        content, text_offsets = to_bytes_and_offsets(texts)
        word_offsets = _word_boundaries(content, text_offsets)
        num_cached = len(self._remembered["words"])
        words = pa.concat_arrays(
            [self._remembered["words"], to_binary_array(content, word_offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._remembered["ids"], self._of_words(words.dictionary[num_cached:])]
        )
        self._remembered.update(
            words=words.dictionary[:_WORD_CACHE_SIZE], ids=ids[:_WORD_CACHE_SIZE]
        )

        id_bytes, id_offsets = to_bytes_and_offsets(
            ids.take(words.indices[num_cached:])
        )
        return to_binary_array(
            id_bytes, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. The array must not contain nulls."""
        end_bytes = np.array(self.end_id, ID_TYPE).tobytes()
        return [
            ids.as_py() + end_bytes
            for ids in (
                self._word_by_word(texts) if self.by_word else self._whole(texts)
            )
        ]


def with_token_ids(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add an ``ids`` column of packed token ids. A null or empty text is encoded as just the end id."""

    @F.arrow_udf("binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, ENCODING_WEIGHT):
                yield pa.array(encoder.encode(texts[row_slice]), pa.binary())

    return docs.withColumn("ids", token_ids.asNondeterministic()(encodable_text()))


def token_id_count(ids_column: str = "ids") -> Column:
    return F.expr(f"octet_length({ids_column}) div {ID_TYPE.itemsize}")
