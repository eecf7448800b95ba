"""Greedy WordPiece token counting in linear time, using the LinMaxMatch automaton (Song et al., 2021)."""

from __future__ import annotations

import re
import string
from collections import deque
from collections.abc import Iterable
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from driftline.llm.corpus import with_text_metrics

# Prefix marking a piece that continues a word.
CONTINUATION_PREFIX = "##"

# Split on whitespace and treat each ASCII punctuation mark as a separate word.
WORD_PATTERN = rf"[^\s{re.escape(string.punctuation)}]+|\S"

_ROOT, _CONTINUATION_ROOT, _NOWHERE = 0, 1, -1
_WORD_CACHE_SIZE = 200_000


def read_vocabulary(path: str) -> list[str]:
    """Read a WordPiece vocabulary from a text file (one piece per line) or a SentencePiece ``.model``.

    SentencePiece can emit a standalone word boundary marker before any character, so its single-character pieces
    may also start a word.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = [
        piece for piece in map(model.id_to_piece, regular_ids) if piece.strip("▁")
    ]
    start_pieces = {
        piece.removeprefix("▁")
        for piece in pieces
        if piece.startswith("▁") or len(piece) == 1
    }
    continuation_pieces = {
        CONTINUATION_PREFIX + piece for piece in pieces if not piece.startswith("▁")
    }
    return sorted(
        {piece for piece in start_pieces if not piece.startswith(CONTINUATION_PREFIX)}
        | continuation_pieces
    )


class WordPieceAutomaton(NamedTuple):
    """A vocabulary trie with failure links and separate roots for word-initial and continuation pieces.

    When a state has no transition for the next character, its longest matches are final: ``pops`` is the number of
    pieces emitted, and ``failure`` is the state for the remaining characters. No backtracking is needed.
    """

    children: list[dict[str, int]]
    failure: list[int]
    pops: list[int]

    @classmethod
    def of(cls, pieces: Iterable[str]) -> WordPieceAutomaton:
        children: list[dict[str, int]] = [{}, {}]
        terminal_states = set()
        for piece in pieces:
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            state = _CONTINUATION_ROOT if is_continuation else _ROOT
            for character in (
                piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
            ):
                state = children[state].setdefault(character, len(children))
                if state == len(children):
                    children.append({})
            terminal_states.add(state)

        failure = [_NOWHERE] * len(children)
        pops = [0] * len(children)
        queue = deque([_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, state in children[parent].items():
                queue.append(state)
                if state in terminal_states:
                    failure[state], pops[state] = _CONTINUATION_ROOT, 1
                    continue
                fallback = failure[parent]
                pop_count = pops[parent]
                while fallback != _NOWHERE and character not in children[fallback]:
                    fallback, pop_count = failure[fallback], pop_count + pops[fallback]
                if fallback != _NOWHERE:
                    failure[state], pops[state] = (
                        children[fallback][character],
                        pop_count,
                    )
        return cls(children, failure, pops)

    def count(self, word: str) -> int:
        """Return the number of greedy longest-match pieces in a word, or 0 if it cannot be tokenized."""
        children, failure, pops = self
        state, num_pieces = _ROOT, 0
        for character in word:
            while character not in children[state]:
                state, num_pieces = failure[state], num_pieces + pops[state]
                if state == _NOWHERE:
                    return 0
            state = children[state][character]
        while state > _CONTINUATION_ROOT:
            state, num_pieces = failure[state], num_pieces + pops[state]
        return num_pieces if state == _CONTINUATION_ROOT else 0


class _TokenCounter:
    """Counts the tokens in a text, using a per-task LRU cache of counts by word."""

    def __init__(self, tables: Broadcast, word_pattern: str) -> None:
        self._tables = tables
        self._words = re.compile(word_pattern)

    @cached_property
    def _count(self):
        return lru_cache(_WORD_CACHE_SIZE)(
            WordPieceAutomaton(*self._tables.value).count
        )

    def __call__(self, text: bytes) -> tuple[int, int, int]:
        counts = list(
            map(self._count, self._words.findall(text.decode(errors="replace")))
        )
        num_unknown = counts.count(0)
        return len(counts), sum(counts) + num_unknown, num_unknown


def with_token_counts(
    docs: DataFrame, pieces: Iterable[str], word_pattern: str = WORD_PATTERN
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` without materializing tokens or shuffling.

    A word that cannot be tokenized greedily counts as one unknown token; there is no limit on word length.
    A null or empty text has no tokens. The broadcast automaton has at most one state per character of the vocabulary.
    """
    tables = docs.sparkSession.sparkContext.broadcast(
        tuple(WordPieceAutomaton.of(pieces))
    )
    return with_text_metrics(
        docs,
        _TokenCounter(tables, word_pattern),
        "n_words long, n_tokens long, n_unknown long",
    )
