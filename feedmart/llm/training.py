"""Shared classifier training utilities: holdout split, bounded sampling and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.rows import lookup_join
from feedmart.operators.skew import skew_join
from feedmart.scratch import materialize

FOLDS = 5


def is_holdout() -> Column:
    """Return true for the 20% of documents held out for evaluation, and for null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(True))


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def sample_labelled_documents(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_rows: int,
    balanced: bool = False,
) -> DataFrame:
    """Sample up to ``max_rows`` documents as ``doc_id``, ``priority``, ``label`` and ``text``.

    Sampling hashes the id, so it is independent of partitioning. Texts are not truncated.
    A ``balanced`` sample has roughly equal class sizes, as does any prefix in priority order.
    Rows with a null id, label or text are dropped. Ids are deduplicated by max label and text.
    """
    labelled_df = labels_df.select("doc_id", F.col(label_col).alias("label")).dropna()
    if balanced:
        class_sizes_df = materialize(
            labelled_df.groupBy("label").agg(F.count("*").alias("peers"))
        )
        labelled_df = skew_join(labelled_df, class_sizes_df, ["label"])
    else:
        labelled_df = labelled_df.withColumn("peers", F.lit(labelled_df.count()))
    # Priority approximates a row's rank within its stratum, so few rows reach the final sort.
    ranked_df = labelled_df.withColumn(
        "priority", hash_to_uniform("doc_id") * F.col("peers")
    )
    sampled_ids_df = (
        ranked_df.filter(F.col("priority") <= 2 * max_rows)
        .groupBy("doc_id")
        .agg(F.min("priority").alias("priority"), F.max("label").alias("label"))
        .orderBy("priority", "doc_id")
        .limit(max_rows)
    )
    texts_df = docs_df.select("doc_id", "text").dropna()
    sample_df = lookup_join(texts_df, sampled_ids_df, "doc_id")
    return sample_df.groupBy("doc_id", "priority", "label").agg(
        F.max("text").alias("text")
    )


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, firmness: float
) -> np.ndarray:
    """Fit a logistic regression on a few dense features using the damped Newton method.

    ``firmness`` is the L2 regularization strength towards ``prior``. Empty input returns the prior.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = np.logaddexp(0, log_odds).sum() - targets @ log_odds
        return log_loss + firmness / 2 * np.square(weights - prior).sum()

    weights = prior.astype(float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + firmness * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + firmness * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
