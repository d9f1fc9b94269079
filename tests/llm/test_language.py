"""Tests for the string kernel and language identification on unseen text."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random
from statistics import fmean

import pytest

from feedmart.llm import queries
from feedmart.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
    kernel_matrix,
    spectrum,
)
from feedmart.llm.training import sample_labelled_documents
from tests.llm.prose import SYLLABLES, prose, texts, with_extra_columns
from tests.support import assert_rows_equal, make_df, collect_tuples

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(0)
    languages = ["north"] * 400 + ["south"] * 60 + ["east"] * 20
    rows = [
        (n, prose(rng, 40, language), language) for n, language in enumerate(languages)
    ]
    edge_cases = [
        (None, "a", "odd"),
        (900, None, "odd"),
        (901, "a", None),
        (902, "", "north"),
        rows[0],
    ]
    return with_extra_columns(
        make_df(spark, SCHEMA, rows + edge_cases), "label", "priority"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples, max_rows=120, landmarks=24)


def test_kernel_counts_shared_ngrams():
    def extract_ngrams(text):
        return {
            text[start : start + size]
            for size in range(1, 5)
            for start in range(len(text))
        }

    first = extract_ngrams(" the cat the cat ")
    second = extract_ngrams(" théâtre cats ")
    expected = len(first & second) / math.sqrt(len(first) * len(second))
    spectra = [spectrum("The cat, the CAT 42"), spectrum("théâtre\ncats")]
    assert kernel_matrix(spectra, spectra).ravel() == pytest.approx(
        [1, expected, expected, 1]
    )


def test_balanced_sample_is_bounded_and_independent_of_partitioning(examples):
    def collect_sample(df):
        return sorted(
            collect_tuples(sample_labelled_documents(df, df, "lang", 45, balanced=True))
        )

    sampled_rows = collect_sample(examples)
    label_counts = Counter(label for _, _, label, _ in sampled_rows)
    assert label_counts.total() <= 45 and all(
        label_counts[language] >= 8 for language in SYLLABLES
    )
    assert sampled_rows == collect_sample(examples.repartition(5))


def test_identifies_language_of_unseen_and_edge_case_texts(spark, model):
    rng = Random(1)
    cases = [
        (prose(rng, count, language), language)
        for language in SYLLABLES
        for count in (3, 60_000)
    ]
    cases += [(None, "und"), ("", "und"), ("12 + 😀 ½", "und"), cases[0]]
    docs = with_extra_columns(
        texts(spark, [(None, text) for text, _ in cases]), "lang_pred", "score"
    )
    predictions = identify_language(docs, model).filter("score BETWEEN 0 AND 1")
    assert_rows_equal(predictions.select("text", "lang_pred"), cases)


def test_rejects_non_alphabetic_and_unknown_language_texts(spark, model):
    valid_row = (1, prose(Random(2), 5, "south"))
    docs = texts(
        spark,
        [valid_row, (2, None), (3, "404"), (4, "これは別の言語で書かれた文章です")],
    )
    assert_rows_equal(filter_by_language_score(docs, model), [valid_row])


@pytest.mark.parametrize("languages", [["north"], ["north", "south"]])
def test_model_with_few_languages_rejects_unknown_languages_and_gibberish(
    spark, examples, languages
):
    model = fit_language_model(
        examples.filter(examples.lang.isin(languages)), max_rows=120, landmarks=24
    )
    rng = Random(3)
    valid_rows = [
        (1, prose(rng, count, language))
        for language in languages
        for count in (1, 3, 40, 5000)
    ]
    # The unknown-language texts and the gibberish are synthetic test data.
    invalid_texts = [
        prose(rng, 40, "east"),
        "これは別の言語で書かれた文章です",
        "xq zzkj wvq qqx jjk",
    ]
    docs = texts(spark, valid_rows + [(2, text) for text in invalid_texts])
    assert_rows_equal(filter_by_language_score(docs, model), valid_rows)


def test_empty_training_data_produces_model_without_languages(spark):
    model = fit_language_model(make_df(spark, SCHEMA, []))
    docs = texts(spark, [(1, "a"), (2, "")])
    assert_rows_equal(
        identify_language(docs, model), [(1, "a", "und", 0), (2, "", "und", 0)]
    )
    assert_rows_equal(filter_by_language_score(docs, model), [(1, "a")])
    assert identify_language(docs.limit(0), model).isEmpty()


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = queries.read(spark, sample_dir, "documents")
    predictions = queries.document_languages(spark, sample_dir).join(docs, "doc_id")
    rows = collect_tuples(predictions.select("doc_id", "held_out", "lang", "lang_pred"))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in rows
    )
    assert (
        fmean(lang == lang_pred for _, held_out, lang, lang_pred in rows if held_out)
        >= 0.98
    )
