"""Tests for clause-level toxicity scoring and lexicon learning. All abusive text is synthetic."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedmart.llm import queries
from feedmart.llm.toxicity import (
    PRIOR_WEIGHTS,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from feedmart.llm.transducers import CASCADE, SYMBOLS, grammar
from tests.llm.prose import prose, texts, with_extra_columns, words
from tests.support import roc_auc, assert_rows_equal, make_df, collect_tuples

DEFAULT_MODEL = ToxicityModel()
GRAMMAR_TABLE = grammar()


@pytest.mark.parametrize(
    ("text", "clauses", "toxic"),
    [
        ("Hello. You are an idiot. Bye", [("You are an idiot", "insult aimed")], 1),
        (
            "You stupid, worthless clown",
            [("You stupid", "insult aimed"), ("worthless clown", "insult piled_on")],
            1,
        ),
        (
            "What a stupid mistake, but you fixed it",
            [("What a stupid mistake", "insult")],
            0,
        ),
        ("You’re not an idiot", [("You’re not an idiot", "negated")], 0),
        ("No, you are an IDIOT", [("you are an IDIOT", "insult aimed")], 1),
        (
            "The witness said you are scum.",
            [("The witness said you are scum", "reported")],
            0,
        ),
        ('The sign read "Go. You idiot"', [('You idiot"', "reported")], 0),
        ("I will hurt you", [("I will hurt you", "threat aimed")], 1),
        ("I will never hurt you", [("I will never hurt you", "negated")], 0),
        ("Kill the process and use your skill", [], 0),
    ],
)
def test_extracts_clause_features_and_predicts_toxicity(text, clauses, toxic):
    _, predicted, spans = DEFAULT_MODEL.judge(text)
    assert [
        (text[start:end], " ".join(features)) for start, end, features, _ in spans
    ] == clauses
    assert predicted == toxic


@given(st.lists(st.sampled_from(SYMBOLS), max_size=40))
def test_composed_transition_table_matches_sequential_transducers(symbols):
    state, composed_weights = 0, []
    for symbol in symbols:
        state, weights = GRAMMAR_TABLE[state][symbol]
        composed_weights += weights

    sequential_weights = []
    for transducer in CASCADE:
        state, output_symbols = transducer.start, []
        for symbol in symbols:
            state, output, weights = transducer.step(state, symbol)
            output_symbols += output
            sequential_weights += weights
        symbols = output_symbols
    assert sorted(composed_weights) == sorted(sequential_weights)


def test_learns_new_insults_and_ignores_rare_words_in_near_duplicates(spark):
    rng = Random(0)

    def make_toxic_text():
        tokens = [*words(rng, 60), "zorblat", "grunkle"]
        return " ".join(rng.sample(tokens, len(tokens)))

    duplicated_text = f"{make_toxic_text()} a peculiar remark {prose(rng, 9)}"
    rows = [(prose(rng, 60), 0) for _ in range(300)] + [
        (make_toxic_text(), 1) for _ in range(30)
    ]
    rows += [(f"{duplicated_text} {prose(rng, 2)}", 1) for _ in range(30)] + [
        (None, 1),
        ("odd", None),
    ]
    labelled_rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs_df = make_df(
        spark,
        "doc_id BIGINT, text STRING, toxic INT",
        [*labelled_rows, (None, "odd", 1)],
    )

    model = fit_toxicity_model(
        with_extra_columns(docs_df, "label"), docs_df.union(docs_df)
    )
    assert model.insults == ("grunkle", "zorblat")
    assert [
        model.judge(text)[1] for text in (make_toxic_text(), "a peculiar remark")
    ] == [1, 0]


def test_edge_case_rows_get_valid_scores(spark):
    long_text = prose(Random(1), 60_000) + ". You idiot"
    rows = [(1, None), (2, ""), (None, "you idiot"), (3, long_text), (3, long_text)]
    scored_df = score_toxicity(
        with_extra_columns(texts(spark, rows), "Score", "clauses"), DEFAULT_MODEL
    )
    expected = [(1, 0), (2, 0), (None, 1), (3, 1), (3, 1)]
    assert_rows_equal(
        scored_df.filter("score > 0 AND score < 1").select("doc_id", "predicted"),
        expected,
    )


def test_empty_input_produces_default_model_and_no_rows(spark):
    model = fit_toxicity_model(
        texts(spark, []), make_df(spark, "doc_id BIGINT, toxic INT", [])
    )
    assert (model.insults, model.weights) == ((), PRIOR_WEIGHTS)
    assert score_toxicity(texts(spark, []), model).isEmpty()


def test_holdout_predictions_meet_auc_and_accuracy_thresholds(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labelled_df = scored_df.join(queries.read(spark, sample_dir, "labels"), "doc_id")
    rows = collect_tuples(labelled_df.select("toxic", "score", "predicted"))
    assert roc_auc((toxic == 1, score) for toxic, score, _ in rows) >= 0.9
    assert sum(toxic == predicted for toxic, _, predicted in rows) >= 0.96 * len(rows)
