"""Tests for base quality metrics and for classifier accuracy and calibration on holdout data."""

from __future__ import annotations

import re
from random import Random
from statistics import fmean

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedmart.llm import queries
from feedmart.llm.quality import assess_quality, fit_quality_model, measure
from feedmart.llm.training import is_holdout
from tests.llm.prose import prose, texts, with_extra_columns
from tests.support import assert_rows_equal, make_df, collect_tuples

TEXT_FRAGMENTS = ["a ", "b ", "a", "\n", "\r", "\x0b", "\x1c", "\xa0", "😀", "#|"]


def labels(spark, rows):
    return make_df(spark, "doc_id BIGINT, quality INT", rows)


@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
    st.integers(1, 3),
)
def test_counts_match_reference_implementation(fragment, repeats):
    text = fragment * repeats
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = text.split("\n")
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    repeated_positions = {
        i + k
        for i, gram in enumerate(trigrams)
        if trigrams.count(gram) > 1
        for k in range(3)
    }
    assert measure(text) == (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            bool(re.search(word_pattern, line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
    )


def test_handles_edge_case_rows_and_base_rule_boundaries(spark):
    unique_words = [f"w{i}" for i in range(50)]
    half_repeated = " ".join(unique_words[:45] + unique_words[:15])
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(unique_words[:49])),
        *[(None, " ".join(unique_words))] * 2,
    ]
    rows += [
        (4, half_repeated),
        (5, f"{half_repeated} w15"),
        (6, prose(Random(0), 60_000)),
    ]
    docs_df = with_extra_columns(texts(spark, rows), "kept", "quality", "n_words")
    model = fit_quality_model(
        docs_df, labels(spark, [(1, 0), (2, 1), (3, 1), (4, None), (None, 0)])
    )

    assert model.probabilities(["", "any"]) == pytest.approx([0.75, 0.75])
    assert_rows_equal(
        assess_quality(docs_df, model).select("doc_id", "n_words", "kept"),
        [
            (1, 0, False),
            (2, 0, False),
            (3, 49, False),
            (None, 50, True),
            (None, 50, True),
        ]
        + [(4, 60, True), (5, 61, False), (6, 60_000, True)],
    )


def test_empty_input_produces_uniform_prior_and_no_rows(spark):
    model = fit_quality_model(texts(spark, []), labels(spark, []))
    assert model.probabilities(["any"]) == [0.5]
    assert assess_quality(texts(spark, []), model).isEmpty()


def test_holdout_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labels_df = queries.read(spark, sample_dir, "labels").withColumnRenamed(
        "quality", "good"
    )
    predictions_df = queries.quality_verdicts(spark, sample_dir).filter(is_holdout())
    predictions_df = predictions_df.join(labels_df, "doc_id")
    rows = collect_tuples(
        predictions_df.select("good", "quality", "base_failed", "kept")
    )
    assert fmean((label - probability) ** 2 for label, probability, _, _ in rows) < 0.02
    assert (
        fmean(kept == label for label, _, base_failed, kept in rows if not base_failed)
        >= 0.98
    )
    assert not any(base_failed and kept for _, _, base_failed, kept in rows)
