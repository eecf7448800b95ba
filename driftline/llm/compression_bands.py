"""Quality filters based on word statistics and length-dependent bands of zstandard compression ratios."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.corpus import with_text_metrics

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_STARTS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_WINDOW_WORDS = 3

# (text size in bytes, min ratio, max ratio) for prose. Longer prose compresses better, while frame overhead
# outweighs the savings on very short text. The bands are wide enough to allow for non-Latin scripts.
PROSE_BANDS = (
    (16, 0.80, 2.00),
    (64, 0.55, 1.30),
    (128, 0.44, 1.10),
    (256, 0.38, 0.95),
    (512, 0.34, 0.84),
    (1024, 0.30, 0.75),
    (4096, 0.24, 0.66),
    (16384, 0.20, 0.60),
    (65536, 0.17, 0.57),
)

# Fitted lower bounds are this many interquartile ranges (IQR) below the median of a length class. The IQR is floored
# at _MIN_RELATIVE_SPREAD times the median, so that a large group of duplicates cannot collapse it to zero.
FENCE_MULTIPLIER = 2.0
_MIN_RELATIVE_SPREAD = 0.035
_CLASSES_PER_DOUBLING = 3

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, "
    "min_ratio double, max_ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once in the text."""
    ngrams = list(zip(*(words[shift:] for shift in range(_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, ngrams), np.int32, len(ngrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS, bool)))


def word_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Return the counts of words, word characters, symbols, duplicate lines and words in repeated n-grams."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_chars = len(text.translate(None, _NOT_WORD_STARTS))
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


@dataclass(frozen=True)
class Compressor:
    """A picklable zstandard compressor; each task lazily creates its own context."""

    level: int = 3

    @cached_property
    def _context(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(self.level, write_content_size=False)

    def __getstate__(self) -> dict:
        return {"level": self.level}

    def ratio(self, text: bytes) -> float:
        """Return the compressed size divided by the original size. The text must not be empty."""
        return len(self._context.compress(text)) / len(text)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. Bands are interpolated over the log of the text length."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[float, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    chunk_band: tuple[float, float] = (0.30, 0.75)
    max_bad_chunk_percent: int = 30
    compressor: Compressor = Compressor()

    @cached_property
    def _band_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes, min_ratios, max_ratios = np.array(sorted(self.bands), float).T
        return np.log(sizes), min_ratios, max_ratios

    def band(self, size: float) -> tuple[float, float]:
        """Return the minimum and maximum compression ratio allowed for a text of ``size`` bytes."""
        log_sizes, min_ratios, max_ratios = self._band_table
        return np.interp(math.log(size), log_sizes, min_ratios), np.interp(
            math.log(size), log_sizes, max_ratios
        )

    def _chunk_ratios(self, text: bytes) -> list[float]:
        """Return each chunk's ratio. The last chunk may overlap the previous one, so all share one size and band."""
        last_start = len(text) - self.chunk_bytes
        starts = (
            [*range(0, last_start, self.chunk_bytes), last_start]
            if last_start >= 0
            else []
        )
        return [
            self.compressor.ratio(text[start : start + self.chunk_bytes])
            for start in starts
        ]

    def whole(self, text: bytes) -> tuple[float | None, float | None, float | None]:
        """Return the compression ratio of the full text and its lower and upper bounds."""
        return (
            (self.compressor.ratio(text), *self.band(len(text)))
            if text
            else (None, None, None)
        )

    def measure(self, text: bytes) -> tuple:
        ratios, (min_ratio, max_ratio) = self._chunk_ratios(text), self.chunk_band
        outlier_counts = sum(ratio < min_ratio for ratio in ratios), sum(
            ratio > max_ratio for ratio in ratios
        )
        return *word_statistics(text), *self.whole(text), len(ratios), *outlier_counts


def _fit_bands_from_histogram(
    histogram: pa.Table, rules: QualityRules, fence: float
) -> Iterator[tuple[float, float, float]]:
    classes, ratios, counts = (
        histogram[name].to_numpy() for name in ("length_class", "ratio", "count")
    )
    for length_class in range(classes.max(initial=0) + 2):
        size = 2 ** (length_class / _CLASSES_PER_DOUBLING)
        mask = classes == length_class
        min_ratio, max_ratio = rules.band(size)
        if n_docs := counts[mask].sum():
            q1, median, q3 = np.quantile(
                ratios[mask],
                [0.25, 0.5, 0.75],
                weights=counts[mask],
                method="inverted_cdf",
            )
            # Widen the band for length classes with a small sample size.
            spread = max(q3 - q1, _MIN_RELATIVE_SPREAD * median) * (1 + 10 / n_docs)
            min_ratio = max(min_ratio, median - fence * spread)
        yield size, float(min_ratio), float(max_ratio)


def fit_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    fence: float = FENCE_MULTIPLIER,
) -> QualityRules:
    """Return ``rules`` with the lower bounds raised to fit this corpus's ratio distribution at each length.

    The tighter bounds also catch padded and templated text, which is only slightly more repetitive than prose. All rows
    within the given bands are used; the driver collects only a histogram of at most about 100 lengths by 2,000 ratios.
    """

    def get_histogram_bin(text: bytes) -> tuple[int | None, float | None]:
        ratio, min_ratio, max_ratio = rules.whole(text)
        if not text or not min_ratio <= ratio <= max_ratio:
            return None, None
        return round(_CLASSES_PER_DOUBLING * math.log2(len(text))), round(ratio, 3)

    binned = with_text_metrics(
        docs.select("text"), get_histogram_bin, "length_class int, ratio double"
    ).dropna()
    histogram = binned.groupBy("length_class", "ratio").count().toArrow()
    fitted_bands = tuple(_fit_bands_from_histogram(histogram, rules, fence))
    return replace(
        rules,
        bands=fitted_bands
        + tuple(band for band in rules.bands if band[0] > fitted_bands[-1][0]),
    )


def with_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add word statistics, compression metrics, ``base_failed``, ``reason`` and ``kept``, without a shuffle.

    ``base_failed`` flags documents with too few words, or too many words in repeated trigrams. Other documents are
    rejected if ``ratio`` is outside the band for their length, or if too many chunks are outside the chunk band.
    The chunk check catches text whose repetitive and random parts average out. Bounds are inclusive. ``reason`` names
    the first failed rule. A null or empty text has no words, a null ratio and no chunks, and is always rejected.
    """
    too_short = f"n_words < {max(rules.min_words, 1)}"
    too_many_repeats = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    bad_chunks = f"100 * (n_repetitive_chunks + n_incompressible_chunks) > {rules.max_bad_chunk_percent} * n_chunks"
    reason = F.expr(
        f"""CASE WHEN {too_short} THEN 'too_short' WHEN {too_many_repeats} THEN 'repeated_words'
            WHEN ratio < min_ratio THEN 'repetitive' WHEN ratio > max_ratio THEN 'incompressible'
            WHEN {bad_chunks} THEN 'bad_chunks' END"""
    )
    result_cols = {
        "base_failed": F.expr(f"{too_short} OR {too_many_repeats}"),
        "reason": reason,
        "kept": reason.isNull(),
    }
    return with_text_metrics(docs, rules.measure, _METRICS_SCHEMA).withColumns(
        result_cols
    )
