"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams of length one to four shared by
two texts, normalized so that self-similarity is 1. A one-vs-rest regression for each language is
solved in the span of a small set of landmark texts (Nyström approximation).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.hashing import BUCKETS, character_buckets, count_unique
from feedmart.llm.rows import make_text_udf, with_struct_fields
from feedmart.llm.training import sample_labelled_documents

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Decision values scale with the square root of the n-gram count up to about this size (~10 words).
SHORT_TEXT_NGRAMS = 160

# Maps ASCII digits, punctuation and control characters to a space, and any other byte to itself.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one column of n-gram weights per language.

    The weights are the landmark n-gram matrix times the dual coefficients. Precomputing this
    product gives the same values as evaluating a kernel row per text, at lower cost.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    sharpness: float = 1.0

    def decisions(self, spectra: Sequence[np.ndarray]) -> np.ndarray:
        """Return decision values (sparse presence matrix times weights), one row per text."""
        sizes = np.array([len(ngrams) for ngrams in spectra])
        ngram_weights = self.weights.take(np.concatenate(spectra), axis=0)
        return (
            np.add.reduceat(ngram_weights, np.cumsum(sizes) - sizes)
            / np.sqrt(sizes)[:, None]
        )

    def predict(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """Yield the most likely language and its probability for each text."""
        probs = _softmax(
            self.sharpness * self.decisions([spectrum(text) for text in texts])
        )
        for text, row in zip(texts, probs, strict=True):
            if self.languages and any(map(str.isalpha, text)):
                yield self.languages[row.argmax()], row.max()
            else:
                yield UNDETERMINED, 0.0

    def resemblances(self, texts: list[str]) -> np.ndarray:
        """Return each text's length-adjusted top decision value, near 1 for a known language."""
        spectra = [spectrum(text) for text in texts]
        length_ratios = np.minimum(
            [len(ngrams) / SHORT_TEXT_NGRAMS for ngrams in spectra], 1
        )
        return self.decisions(spectra).max(axis=1) / np.sqrt(length_ratios)


def spectrum(text: str) -> np.ndarray:
    """Return the distinct character n-gram buckets of a text's lowercased words. Never empty."""
    words = b" ".join(text.lower().encode().translate(LETTERS_ONLY).split()).decode()
    return count_unique(character_buckets(f" {words} ", MAX_NGRAM_LENGTH))[0]


def kernel_matrix(
    spectra: Sequence[np.ndarray], landmarks: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the normalized kernel value for every (text, landmark) pair."""
    landmark_bitsets = np.zeros((BUCKETS, (len(landmarks) + 7) // 8), np.uint8)
    for index, landmark in enumerate(landmarks):
        landmark_bitsets[landmark, index // 8] |= 128 >> index % 8
    overlap_counts = [
        np.unpackbits(landmark_bitsets[ngrams], axis=1, count=len(landmarks)).sum(
            axis=0, dtype=np.int32
        )
        for ngrams in spectra
    ]
    return overlap_counts / np.sqrt(
        np.outer(list(map(len, spectra)), list(map(len, landmarks)))
    )


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    max_rows: int = 3000,
    landmarks: int = 384,
    reg_param: float = 0.1,
) -> LanguageModel:
    """Fit a model on at most ``max_rows`` documents, roughly balanced across languages.

    Documents missing an id, label or text are skipped. If none remain, the model has no languages.
    """
    sample_df = sample_labelled_documents(
        docs, docs, label_col, max_rows, balanced=True
    )
    ngrams_udf = make_text_udf(lambda texts: map(spectrum, texts), "array<int>")
    table = sample_df.select(
        "priority", "doc_id", "label", ngrams_udf("text").alias("grams")
    ).toArrow()
    if not table.num_rows:
        return LanguageModel((), np.zeros((BUCKETS, 1), np.float32))
    order = np.lexsort((table["doc_id"].to_numpy(), table["priority"].to_numpy()))
    spectra = [table["grams"][index].values.to_numpy() for index in order]
    languages, labels = np.unique(table["label"].to_numpy()[order], return_inverse=True)

    landmark_spectra = spectra[:landmarks]
    kernel = kernel_matrix(spectra, landmark_spectra)
    # Diagonal jitter keeps the system non-singular when there are duplicate landmarks.
    penalty = reg_param * kernel[: len(landmark_spectra)] + 1e-6 * np.eye(
        len(landmark_spectra)
    )
    dual_coef = np.linalg.solve(
        kernel.T @ kernel + penalty, kernel.T @ np.eye(len(languages))[labels]
    )
    weights = np.zeros((BUCKETS, len(languages)))
    for landmark, coef in zip(landmark_spectra, dual_coef, strict=True):
        weights[landmark] += coef / np.sqrt(len(landmark))
    inv_temperature = _fit_inverse_temperature(kernel @ dual_coef, labels)
    return LanguageModel(
        tuple(map(str, languages)), weights.astype(np.float32), inv_temperature
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its probability as ``score``.

    Each text is scored independently and in full, without a shuffle, so duplicate rows get the
    same result. Ties resolve to the first language in code point order. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no languages. Empty input
    returns an empty DataFrame.
    """
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Drop documents that have no letters or whose language score is below ``min_score``.

    The score is the probability of the most likely language. If the model has too few languages
    for that to ever fall below ``min_score``, the language's decision value is used instead.

    A model with no languages cannot score texts, so only documents with no letters are dropped.
    """
    docs_with_letters = docs.filter(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return docs_with_letters
    if len(model.languages) * min_score <= 1:
        return docs_with_letters.filter(
            make_text_udf(model.resemblances, "double")("text") >= min_score
        )
    return docs_with_letters.filter(_predict_language(model)["score"] >= min_score)


def _predict_language(model: LanguageModel) -> Column:
    return make_text_udf(model.predict, "lang_pred string, score double")("text")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_inverse_temperature(decision_values: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the softmax inverse temperature that minimizes cross-entropy.

    Label smoothing allows for one unobserved misclassification.
    """
    num_rows, num_languages = decision_values.shape
    targets = (np.eye(num_languages)[labels] * num_rows + 1 / num_languages) / (
        num_rows + 1
    )

    def loss(inv_temperature: float) -> float:
        return -(targets * np.log(_softmax(inv_temperature * decision_values))).sum()

    return float(min(np.geomspace(1, 32, 41), key=loss))
