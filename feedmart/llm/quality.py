"""Quality filtering: fixed rules on length and repetition, then a calibrated classifier.

The classifier is a logistic regression on hashed word and character n-grams. Its out-of-fold
margins are calibrated to probabilities with Platt scaling, so thresholds can stay fixed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.hashing import (
    BUCKETS,
    character_buckets,
    part_indices,
    count_unique,
    word_buckets,
    word_hashes,
)
from feedmart.llm.rows import make_text_udf, with_struct_fields
from feedmart.llm.training import fit_logistic, sample_labelled_documents, sigmoid

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MAX_NGRAM_LENGTH = 3

CALIBRATION_FOLDS = 3
EPOCHS = 12
# Weight of each row's loss relative to the L2 penalty.
INVERSE_REGULARIZATION = 30.0

METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    quality double"""

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Linear model of the calibrated log-odds of good quality, with one weight per hash bucket."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        buckets, values = zip(*map(features, texts), strict=True)
        terms = self.weights[np.concatenate(buckets)] * np.concatenate(values)
        return sigmoid(
            np.bincount(part_indices(buckets), terms, len(texts)) + self.bias
        )


def features(text: str) -> Features:
    """Return a sparse unit vector: n-gram hash buckets and square roots of relative frequencies."""
    hashes = word_hashes(text)
    # Hashing bigrams by their difference puts every immediately repeated word in the same bucket.
    bigram_buckets = word_buckets(np.diff(hashes))
    ngram_buckets = np.concatenate(
        [
            word_buckets(hashes),
            bigram_buckets,
            character_buckets(text, MAX_NGRAM_LENGTH),
        ]
    )
    buckets, counts = count_unique(ngram_buckets)
    return buckets, np.sqrt(counts / max(len(ngram_buckets), 1)).astype(np.float32)


def measure(text: str) -> tuple[int, int, int, int, int]:
    """Compute the five text metrics described in :func:`assess_quality`."""
    encoded = text.encode()
    words = encoded.split()
    n_whitespace = len(encoded) - len(encoded.translate(None, WHITESPACE_BYTES))
    n_symbols = len(encoded) - len(encoded.translate(None, SYMBOLS))
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - n_whitespace,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = 3000
) -> QualityModel:
    """Train the classifier on at most ``max_rows`` documents labelled 1 (good) or 0 (bad).

    If either class is missing, the model predicts the smoothed fraction of good labels for every
    text, which is 0.5 when there are no labels.
    """
    sample = sample_labelled_documents(docs, labels, label_col, max_rows)
    features_udf = make_text_udf(
        lambda texts: map(features, texts), "at array<int>, value array<float>"
    )
    table = with_struct_fields(sample, features_udf("text")).drop("text").toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    vectors = [
        (table["at"][i].values.to_numpy(), table["value"][i].values.to_numpy())
        for i in order
    ]
    is_positive = table["label"].to_numpy()[order] > 0
    n_pos = int(is_positive.sum())
    n_neg = int((~is_positive).sum())
    if not n_pos or not n_neg:
        return QualityModel(
            np.zeros(BUCKETS, np.float32), math.log((n_pos + 1) / (n_neg + 1))
        )

    # Stratified cross-validation: each fold is scored by a model trained on the other folds.
    folds = np.argsort(np.argsort(is_positive, kind="stable")) % CALIBRATION_FOLDS
    models, margins = [], np.zeros(len(vectors))
    for fold in range(CALIBRATION_FOLDS):
        weights, bias = _fit_sparse_logistic(
            vectors, is_positive, np.flatnonzero(folds != fold)
        )
        models.append((weights, bias))
        for row in np.flatnonzero(folds == fold):
            margins[row] = weights[vectors[row][0]] @ vectors[row][1] + bias
    targets = np.where(is_positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    design_matrix = np.column_stack([margins, np.ones(len(vectors))])
    slope, intercept = fit_logistic(
        design_matrix, targets, np.array([1.0, 0.0]), firmness=1.0
    )
    weights, bias = (
        np.mean(fold_params, axis=0) for fold_params in zip(*models, strict=True)
    )
    return QualityModel(
        (slope * weights).astype(np.float32), float(slope * bias + intercept)
    )


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_quality: float = 0.5,
) -> DataFrame:
    """Add five text metrics, a ``quality`` probability, and the flags ``base_failed`` and ``kept``.

    Words are separated by ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (characters
    in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram). Texts that are
    too short or too repetitive fail the base rules; the rest are kept if they score at least
    ``min_quality``.

    Each row is scored independently, without truncation or a shuffle, so duplicate rows get
    identical results. Null text is treated as empty: all metrics are 0, so it fails the length
    rule. Empty input produces empty output.
    """

    def score_batch(texts: list[str]) -> Iterator[tuple]:
        for text, probability in zip(texts, model.probabilities(texts), strict=True):
            yield *measure(text), probability

    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_struct_fields(
        docs, make_text_udf(score_batch, METRICS_SCHEMA)("text")
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("quality") >= min_quality),
        }
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return 3 + int(np.minimum(np.diff(starts), 3).sum())


def _fit_sparse_logistic(
    vectors: Sequence[Features], is_positive: np.ndarray, train_indices: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2 logistic regression on the training rows using stochastic dual coordinate ascent."""
    weights = np.zeros(BUCKETS, np.float32)
    bias = 0.0
    duals = np.zeros(len(vectors))
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for row in rng.permutation(train_indices):
            buckets, values = vectors[row]
            active_weights = weights.take(buckets)
            error = float(is_positive[row]) - sigmoid(active_weights @ values + bias)
            # Each row has squared norm 2 including the bias, and the loss curvature is at most 1/4.
            step = float(
                (INVERSE_REGULARIZATION * error - duals[row])
                / (1 + INVERSE_REGULARIZATION / 2)
            )
            duals[row] += step
            weights.put(buckets, active_weights + step * values)
            bias += step
    return weights, bias
