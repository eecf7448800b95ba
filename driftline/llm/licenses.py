"""Licence detection using a positional inverted index of the rare words in licence templates.

Each word is weighted by its inverse document frequency (IDF) across the templates. A template matches where

- its first key phrase matches exactly, which anchors the expected positions of its other words,
- its other key phrases match exactly within ``slack`` words of their expected positions, and
- the words found within ``slack`` of their expected positions make up at least ``min_coverage`` of its weight.

Only the highest-IDF words of each template are indexed: just enough that the rest cannot reach the coverage threshold
on their own (prefix filtering). Only a document's rare licence words are looked up, yet no match is missed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.corpus import with_text_metrics
from driftline.llm.license_templates import TEMPLATES, Template

MIN_COVERAGE = 0.7
SLACK = 4

# Lowercases A to Z and maps non-alphanumeric ASCII bytes to spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_MATCHES_SCHEMA = "n_words long, matches array<struct<start: long, template: string, label: string, coverage: double>>"


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


class _TemplatePattern(NamedTuple):
    """A template's words and key phrases, with offsets relative to the start of its first key phrase."""

    template: Template
    words: list[tuple[int, bytes]]
    phrases: list[tuple[int, list[bytes]]]
    mandatory: frozenset[bytes]

    @classmethod
    def of(cls, template: Template) -> _TemplatePattern:
        words, phrases = [], []
        for i, segment in enumerate(
            map(_words, re.split(rb"[\[\]]", template.text.encode()))
        ):
            if i % 2 and segment:
                phrases.append((len(words), segment))
            words += segment
        if not phrases:
            raise ValueError(f"The template {template.name} has no [key phrase]")
        anchor = phrases[0][0]
        mandatory = frozenset(word for _, phrase in phrases for word in phrase)
        anchored_phrases = [(start - anchor, phrase) for start, phrase in phrases]
        return cls(
            template, list(enumerate(words, -anchor)), anchored_phrases, mandatory
        )


class LicenseIndex:
    """An inverted index of the templates' rare words; its size depends only on the templates."""

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        min_coverage: float = MIN_COVERAGE,
        slack: int = SLACK,
    ):
        self.min_coverage = min_coverage
        self.slack = slack
        self._patterns = [_TemplatePattern.of(template) for template in templates]
        doc_freq = Counter(
            word
            for pattern in self._patterns
            for word in {word for _, word in pattern.words}
        )
        self.idf = {
            word: math.log(1 + len(templates) / count)
            for word, count in doc_freq.items()
        }
        self._vocabulary = frozenset(self.idf)
        self._weights = [
            sum(self.idf[word] for _, word in pattern.words)
            for pattern in self._patterns
        ]

        self._postings: dict[bytes, list[tuple[int, int]]] = {}
        for pattern_id, pattern in enumerate(self._patterns):
            unindexed_weight = self._weights[pattern_id]
            for offset, word in sorted(
                pattern.words, key=lambda entry: -self.idf[entry[1]]
            ):
                self._postings.setdefault(word, []).append((pattern_id, offset))
                unindexed_weight -= self.idf[word]
                if unindexed_weight < min_coverage * self._weights[pattern_id]:
                    break

    def _look_up(
        self, doc_terms: frozenset[bytes]
    ) -> dict[int, list[tuple[int, bytes]]]:
        """Group the postings of a document's rare words by template, skipping any whose mandatory words are missing."""
        candidates = defaultdict(list)
        for word in self._postings.keys() & doc_terms:
            for pattern_id, offset in self._postings[word]:
                if self._patterns[pattern_id].mandatory <= doc_terms:
                    candidates[pattern_id].append((offset, word))
        return candidates

    def _aligned(
        self,
        pattern: _TemplatePattern,
        postings: list[tuple[int, bytes]],
        positions: Mapping[bytes, list[int]],
    ) -> set[int]:
        """Return the starts where the first key phrase matches and a rare word is near its expected position."""
        shifts = range(-self.slack, self.slack + 1)
        starts = {
            pos - offset + shift
            for offset, word in postings
            for pos in positions[word]
            for shift in shifts
        }
        for offset, word in enumerate(pattern.phrases[0][1]):
            starts.intersection_update(pos - offset for pos in positions[word])
        return starts

    def _is_near(self, positions: list[int], expected_pos: int) -> bool:
        i = bisect_left(positions, expected_pos - self.slack)
        return i < len(positions) and positions[i] <= expected_pos + self.slack

    def _has_phrase(
        self, words: list[bytes], phrase: list[bytes], expected_pos: int
    ) -> bool:
        starts = range(max(expected_pos - self.slack, 0), expected_pos + self.slack + 1)
        return any(words[start : start + len(phrase)] == phrase for start in starts)

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, str, str, float]]:
        """Yield the start position, template name, label and coverage of each match."""
        doc_terms = self._vocabulary.intersection(words)
        candidates = self._look_up(doc_terms)
        positions = defaultdict(list)
        for pos, word in enumerate(words if candidates else ()):
            if word in doc_terms:
                positions[word].append(pos)

        for pattern_id, postings in candidates.items():
            pattern = self._patterns[pattern_id]
            for start in self._aligned(pattern, postings, positions):
                matched = (
                    word
                    for offset, word in pattern.words
                    if self._is_near(positions[word], start + offset)
                )
                coverage = sum(map(self.idf.get, matched)) / self._weights[pattern_id]
                has_phrases = all(
                    self._has_phrase(words, phrase, start + offset)
                    for offset, phrase in pattern.phrases
                )
                if coverage >= self.min_coverage and has_phrases:
                    yield start, pattern.template.name, pattern.template.label, coverage

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, str, str, float]]]:
        words = _words(text)
        return len(words), sorted(self.matches(words))


def with_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Add ``n_words``, all ``matches``, their distinct sorted ``labels``, and the maximum coverage as ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A match's ``start``
    is the zero-based word index at which its first key phrase begins; matches may overlap and are sorted by start
    and template. A null or empty text has no words, no matches and a score of 0. No shuffle is required.
    """
    with_matches = with_text_metrics(
        docs, (index or LicenseIndex()).scan, _MATCHES_SCHEMA
    )
    labels = F.sort_array(F.array_distinct("matches.label"))
    max_coverage = F.array_max("matches.coverage")
    return with_matches.withColumns(
        {"labels": labels, "score": F.coalesce(max_coverage, F.lit(0.0))}
    )
