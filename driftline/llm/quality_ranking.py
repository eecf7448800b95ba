"""Document quality classifier trained on preference pairs (Bradley and Terry, 1952), with a quantile threshold.

A document's strength is a linear function of features extracted from its full text. The probability that one document
is preferred to another is the logistic function of their difference in strength. Only training uses a bounded sample;
scores and the threshold are computed over all documents.
"""

from __future__ import annotations

import math
import operator
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.compression_bands import Compressor
from driftline.llm.corpus import (
    join_by_document_key,
    document_key,
    unpack_document,
    with_text_metrics,
)
from driftline.operators.lookup import LookupTable
from driftline.operators.quantiles import exact_quantile
from driftline.operators.sampling import deterministic_uniform, sample_by_key
from driftline.runtime import stage_to_parquet

# Maximum number of labelled documents or preference pairs sampled for training.
MAX_EXAMPLES = 50_000

# Score assigned to a document whose strength equals the threshold.
PASS_SCORE = 0.3

_MIN_PAIRS_PER_DOCUMENT = 8
_RIDGE = 1e-5
_NEWTON_STEPS = 50

_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"-()",
    "!?",
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (i for i, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars),
            6 + byte // 128,
        )
        for byte in range(256)
    ]
)
SIGNALS = (
    *(
        "lower_case",
        "upper_case",
        "digits",
        "white_space",
        "punctuation",
        "exclamations",
        "symbols",
        "non_ascii",
    ),
    *(
        "log_words",
        "shortness",
        "log_word_bytes",
        "log_line_words",
        "distinct_words",
        "stuttered_words",
    ),
    *("distinct_lines", "log_compression", "compression"),
)
_COMPRESSOR = Compressor(level=1)


def text_signals(text: bytes) -> list[float] | None:
    """Compute the language-agnostic features listed in ``SIGNALS``, or return None if the text has no words."""
    words = text.split()
    if not words:
        return None
    n = len(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    ratio = _COMPRESSOR.ratio(text)
    class_freqs = np.bincount(
        _CLASS_OF_BYTE, np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ) / len(text)
    lengths = math.log(n), n**-0.5, math.log(len(text) / n), math.log(n / len(lines))
    diversity = (
        len(set(words)) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
    )
    return [
        *class_freqs.tolist(),
        *lengths,
        *diversity,
        math.log(ratio),
        min(ratio, 1.0),
    ]


def _logistic_fit(
    features: np.ndarray, targets: np.ndarray | float, l2_penalty: float
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with Newton's method and return its weights."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.mean(np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - targets) / len(features) + l2_penalty * weights
        hessian = (features.T * (probs * (1 - probs))) @ features / len(
            features
        ) + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if gradient @ step < 1e-12:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with one weight per feature in ``SIGNALS``. When trained on labels, ``calibration`` holds
    the slope and intercept that map a strength to the log-odds of a positive label."""

    weights: tuple[float, ...] = (0.0,) * len(SIGNALS)
    calibration: tuple[float, float] | None = None

    def strength(self, text: bytes) -> tuple[float | None]:
        features = text_signals(text)
        return (features and math.sumprod(features, self.weights),)


def _fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> Ranker:
    if not len(winners):
        return Ranker()
    # Scale features so the L2 penalty treats them equally. The floor avoids amplifying near-constant features.
    scale = np.maximum(features.std(axis=0), 0.01)
    scaled = features / scale
    return Ranker(
        tuple(
            (
                _logistic_fit(scaled[winners] - scaled[losers], 1.0, _RIDGE) / scale
            ).tolist()
        )
    )


def _signals_by_id(
    docs: DataFrame, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the requested ids that have non-blank text, sorted ascending, and the mean feature vector of each."""
    ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(doc_ids, pa.int64())})
    )
    texts = LookupTable(ids_df, len(doc_ids)).join(
        docs.select("doc_id", "text"), ["doc_id"], "left_semi"
    )
    features_df = with_text_metrics(
        texts, lambda text: (text_signals(text),), "signals array<double>"
    )
    means = [F.avg(F.col("signals")[i]).alias(name) for i, name in enumerate(SIGNALS)]
    table = (
        features_df.filter("signals IS NOT NULL")
        .groupBy("doc_id")
        .agg(*means)
        .toArrow()
        .sort_by("doc_id")
    )
    return table["doc_id"].to_numpy(), np.column_stack(
        [table[name].to_numpy() for name in SIGNALS]
    )


def _sample_rows(df: DataFrame, limit: int) -> pa.Table:
    """Collect a deterministic sample of up to ``limit`` rows. Pre-sampling keeps the final single-task sort small."""
    candidates = sample_by_key(df, df.columns, (2 * limit + 100) / max(df.count(), 1))
    return (
        candidates.orderBy(deterministic_uniform(df.columns), *df.columns)
        .limit(limit)
        .toArrow()
    )


def fit_to_preferences(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = MAX_EXAMPLES
) -> Ranker:
    """Fit a ranker to a pseudo-random sample of at most ``max_pairs`` pairs of ``winner`` and ``loser`` ids.

    Pairs are not deduplicated. A pair is dropped if either id is null, unknown or has blank text. If no pairs
    remain, all documents get the same strength.
    """
    sample = _sample_rows(pairs.select("winner", "loser").dropna(), max_pairs)
    pair_ids = np.stack([sample["winner"].to_numpy(), sample["loser"].to_numpy()])
    doc_ids, features = _signals_by_id(docs, np.unique(pair_ids))
    return _fit_bradley_terry(
        features,
        *np.searchsorted(doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]),
    )


def fit_to_labels(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_EXAMPLES
) -> Ranker:
    """Fit a ranker to a pseudo-random sample of at most ``max_labelled`` ids with a ``quality`` label of 0 or 1.

    Each document is paired with the opposite class at least eight times, with the positive example as the winner.
    Null labels, ids with conflicting labels, and unknown or blank documents are dropped. If either class is then
    empty, all documents get the same strength.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("vote"))
    sample = _sample_rows(mean_labels.filter("vote IN (0, 1)"), max_labelled)
    sampled_ids = sample["doc_id"].to_numpy()
    doc_ids, features = _signals_by_id(docs, sampled_ids)
    is_positive = np.isin(doc_ids, sampled_ids[sample["vote"].to_numpy() == 1])
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    if not len(positives) or not len(negatives):
        return Ranker()

    num_pairs = _MIN_PAIRS_PER_DOCUMENT * max(len(positives), len(negatives))
    paired_negatives = np.random.default_rng(0).permutation(
        np.resize(negatives, num_pairs)
    )
    ranker = _fit_bradley_terry(
        features, np.resize(positives, num_pairs), paired_negatives
    )

    strengths = features @ ranker.weights
    mean_strength = strengths.mean()
    design_matrix = np.column_stack(
        [strengths - mean_strength, np.ones(len(strengths))]
    )
    slope, intercept = _logistic_fit(
        design_matrix, is_positive.astype(float), _RIDGE / len(design_matrix)
    )
    return replace(
        ranker, calibration=(float(slope), float(intercept - slope * mean_strength))
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _threshold(
    strengths: DataFrame, ranker: Ranker, reject_share: float | None
) -> float:
    """Return the minimum strength a document needs to pass the filter."""
    if reject_share is None and ranker.calibration:
        slope, intercept = ranker.calibration
        reject_prob = _logistic(-(slope * F.col("strength") + intercept))
    else:
        reject_prob = F.lit(float(reject_share or 0))
    total, expected_rejected = (
        strengths.filter("strength IS NOT NULL")
        .agg(F.count("*"), F.sum(reject_prob))
        .first()
    )
    if not total:
        return 0.0
    num_rejected = min(round(expected_rejected), total - 1)
    return exact_quantile(strengths, "strength", (num_rejected + 0.5) / total)


def _score_documents(
    docs: DataFrame, ranker: Ranker, reject_share: float | None
) -> DataFrame:
    if reject_share is not None and not 0 <= reject_share < 1:
        raise ValueError("reject_share must be at least 0 and below 1")
    metrics_df = with_text_metrics(
        docs.select("doc_id", "text"), ranker.strength, "strength double"
    )
    strengths = stage_to_parquet(metrics_df.select(document_key(), "strength"))
    margin = F.col("strength") - _threshold(strengths, ranker, reject_share)
    score = F.coalesce(
        PASS_SCORE / (1 + (1 - PASS_SCORE) * F.expm1(-margin)), F.lit(0.0)
    )
    return strengths.withColumn("score", F.least(score, F.lit(1.0))).withColumn(
        "kept", F.col("score") >= PASS_SCORE
    )


def quality_scores(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` (0 to 1) and ``kept`` flag.

    The threshold is the exact ``reject_share`` quantile of all strengths. ``reject_share`` defaults to the predicted
    fraction of low-quality documents in this corpus, or 0 if the ranker was not trained on labels. The score is the
    win probability against a fixed baseline, chosen so that documents at the threshold score ``PASS_SCORE``. All
    ties at the threshold are kept. Null or blank text has a null strength, scores 0 and is rejected. Duplicate rows
    each count towards the quantile.
    """
    return _score_documents(docs, ranker, reject_share).select(
        "key.doc_id", "strength", "score", "kept"
    )


def filter_by_quality(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows that ``quality_scores`` marks as ``kept``, with their original columns."""
    rejected = (
        _score_documents(docs, ranker, reject_share)
        .filter("NOT kept")
        .select("key", "kept")
        .distinct()
    )
    return unpack_document(join_by_document_key(docs, rejected).filter("kept IS NULL"))
