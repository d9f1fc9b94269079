"""Toxicity scoring with a weighted finite-state grammar over clauses.

A lexicon maps words to symbols, and a composed transducer (see ``transducers``) weights each
clause for insults, threats, direct address, negation and reported speech. Labelled data is used
to extend the lexicon with insults in any language and to fit the weights.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.columns import total
from feedmart.llm.rows import make_text_udf, with_struct_fields
from feedmart.llm.training import fit_logistic, sample_labelled_documents, sigmoid
from feedmart.llm.transducers import CLAUSE_DELIMITERS, HOSTILE_SYMBOLS, grammar
from feedmart.scratch import materialize

WORD_PATTERN = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*")
TOKEN_PATTERN = re.compile(WORD_PATTERN.pattern + r"""|[.!?,;:"“”„«»\n]""")

# English words and punctuation for each grammar symbol.
LEXICON = {
    "insult": """asshole assholes bastard bastards bitch clown clowns cretin disgusting dumb fool
        fools idiot idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum
        scumbag stupid trash vermin worthless""",
    "violence": "hurt kill lynch murder punch shoot slaughter stab strangle torture",
    "intent": "deserve deserves going gonna i'll shall should wanna we'll will",
    "target": "you you'll you're your yours yourself yourselves",
    "negator": """ain't aren't can't didn't doesn't don't isn't never no nor not wasn't won't
        wouldn't""",
    "reporter": "alleged called claimed claims quoted reported said says shouted told wrote",
    "quote": '" “ ” „ « »',
    "pause": ", : but",
    "stop": ". ! ? ;",
}

# Prior weights in log-odds. "dilution" is multiplied by the log-scaled text length.
PRIOR_WEIGHTS = {
    "bias": -3.0,
    "insult": 2.0,
    "piled_on": 2.0,
    "threat": 2.5,
    "aimed": 2.5,
    "negated": 0.2,
    "reported": 0.2,
    "dilution": -0.2,
}
PRIOR_STRENGTH = 0.25

# A learned insult is at least this many times as frequent in toxic texts as in clean ones.
MIN_LIFT = 20
# Stems match words by prefix, and must have been observed with several different suffixes.
STEM_LENGTHS = (5, 6, 7, 8)
MIN_STEM_FORMS = 4

RESULT_SCHEMA = """score double, predicted int,
    clauses array<struct<start: long, end: long, patterns: array<string>, weight: double>>"""

Clause = tuple[int, int, tuple[str, ...]]


class ToxicityModel:
    """A grammar-based toxicity classifier. Defaults to the English lexicon and prior weights."""

    def __init__(
        self,
        insults: Iterable[str] = (),
        stems: Iterable[str] = (),
        weights: Mapping[str, float] = PRIOR_WEIGHTS,
    ):
        self.insults = tuple(insults)
        self.stems = tuple(stems)
        self.weights = dict(weights)
        built_in = {
            word: symbol for symbol, words in LEXICON.items() for word in words.split()
        }
        self._symbols = {
            **dict.fromkeys(self.insults, "insult"),
            **built_in,
            "\n": "line",
        }
        self._table = grammar()
        self._triggers = ahocorasick.Automaton()
        hostile_words = (
            word for word, symbol in self._symbols.items() if symbol in HOSTILE_SYMBOLS
        )
        for trigger in (*hostile_words, *self.stems):
            self._triggers.add_word(trigger, trigger)
        self._triggers.make_automaton()

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield the start offset, end offset and weight names of each matching clause."""
        # Fast path: a match requires a hostile word, and most texts contain none.
        if next(self._triggers.iter(_normalize_text(text)), None) is None:
            return
        state, start, patterns = 0, None, []
        for token in TOKEN_PATTERN.finditer(text + "\n"):
            word = _normalize_text(token[0])
            symbol = self._symbols.get(
                word, "insult" if word.startswith(self.stems) else "word"
            )
            state, weight_names = self._table[state][symbol]
            patterns += weight_names
            if symbol in CLAUSE_DELIMITERS:
                if patterns:
                    yield start, token.start(), tuple(patterns)
                start, patterns = None, []
            elif start is None:
                start = token.start()

    def judge(self, text: str) -> tuple[float, int, list[tuple]]:
        """Return the toxicity score, predicted label and weighted clauses for a text."""
        clauses = list(self.clauses(text))
        features = zip(PRIOR_WEIGHTS, _extract_features(text, clauses), strict=True)
        score = float(
            sigmoid(sum(self.weights[name] * value for name, value in features))
        )
        weighted = [
            (*clause, sum(self.weights[name] for name in clause[2]))
            for clause in clauses
        ]
        return score, int(score >= 0.5), weighted


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 20_000,
) -> ToxicityModel:
    """Learn insults and weights from at most ``max_rows`` documents with a 0/1 label.

    Returns the default model if there are no usable labels.
    """
    sample_df = sample_labelled_documents(docs_df, labels_df, label_col, max_rows)
    sample_df = materialize(
        sample_df.select("text", (F.col("label").cast("int") > 0).alias("toxic"))
    )
    model = ToxicityModel(*_learn_insults(sample_df))
    features_udf = make_text_udf(
        lambda texts: (
            _extract_features(text, list(model.clauses(text))) for text in texts
        ),
        "array<double>",
    )
    rows = sorted(sample_df.select(features_udf("text"), "toxic").collect())
    weights = fit_logistic(
        np.array([features for features, _ in rows]).reshape(-1, len(PRIOR_WEIGHTS)),
        np.array([is_toxic for _, is_toxic in rows], float),
        np.array(list(PRIOR_WEIGHTS.values())),
        PRIOR_STRENGTH,
    )
    weights_by_name = dict(zip(PRIOR_WEIGHTS, weights.tolist(), strict=True))
    return ToxicityModel(model.insults, model.stems, weights_by_name)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and the matched ``clauses``.

    Rows are scored independently, without truncation or a shuffle, so duplicates get identical
    results. Clause offsets are in code points and end-exclusive. Null and empty texts have no
    clauses and score the same as any other unmatched text. Empty input yields empty output.
    """
    score_udf = make_text_udf(lambda texts: map(model.judge, texts), RESULT_SCHEMA)
    return with_struct_fields(docs_df, score_udf("text"))


def _normalize_text(text: str) -> str:
    return text.casefold().replace("’", "'")


def _extract_features(text: str, clauses: list[Clause]) -> list[float]:
    """Return the feature vector in ``PRIOR_WEIGHTS`` order. Duplicate clauses count once."""
    distinct_clauses = {(text[start:end], patterns) for start, end, patterns in clauses}
    features = Counter(name for _, patterns in distinct_clauses for name in patterns)
    features["bias"] = 1
    features["dilution"] = math.log1p(len(text) / 1000) if clauses else 0
    return [float(features[name]) for name in PRIOR_WEIGHTS]


def _learn_insults(sample_df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the words and stems strongly and significantly associated with toxic texts."""
    words_df = materialize(_compute_word_support(sample_df))
    toxic_total, clean_total, num_tests = words_df.agg(
        total("toxic_docs"), total("clean"), F.count_if(F.col("toxic") > 0)
    ).first()
    if not toxic_total or not clean_total:
        return [], []
    is_significant = _is_significant(
        toxic_total / (toxic_total + clean_total), num_tests
    )
    stems_df = (
        words_df.withColumn("length", F.explode(F.lit(list(STEM_LENGTHS))))
        .filter(F.length("word") >= F.col("length"))
        .groupBy(F.left("word", "length").alias("word"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.count_if(F.col("toxic") > 0).alias("forms"),
        )
        .filter(F.col("forms") >= MIN_STEM_FORMS)
    )
    results = (
        df.filter(is_significant).select("word").collect()
        for df in (words_df, stems_df)
    )
    return tuple(sorted(word for (word,) in rows) for rows in results)


def _compute_word_support(sample_df: DataFrame) -> DataFrame:
    """Count documents (``clean``, ``toxic_docs``) and independent ``toxic`` occurrences per word.

    Duplicates and near-duplicates of one toxic text would make all its rare words look like
    insults, so occurrences are independent only if both their left and right contexts differ.
    """
    occurrences_df = sample_df.mapInArrow(
        _count_word_occurrences,
        "word string, left string, right string, docs long, clean long",
    )
    left_contexts_df = occurrences_df.groupBy("word", "left").agg(
        F.min(F.when(F.col("right").isNotNull(), F.xxhash64("right"))).alias("right"),
        F.sum("docs").alias("docs"),
        F.sum("clean").alias("clean"),
    )
    return left_contexts_df.groupBy("word").agg(
        F.least(F.count_distinct("right"), total("docs")).alias("toxic"),
        total("docs").alias("toxic_docs"),
        total("clean").alias("clean"),
    )


def _count_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each batch, emit document counts per word and a row per word context in toxic texts."""
    field_names = ("word", "left", "right", "docs", "clean")
    row_type = pa.struct(
        zip(field_names, [pa.string()] * 3 + [pa.int64()] * 2, strict=True)
    )
    for batch in batches:
        toxic_docs, clean_docs, contexts = Counter(), Counter(), set()
        for text, is_toxic in zip(
            batch["text"], batch["toxic"].to_pylist(), strict=True
        ):
            words = WORD_PATTERN.findall(_normalize_text(text.as_py()))
            (toxic_docs if is_toxic else clean_docs).update(set(words))
            if is_toxic:
                contexts.update(
                    zip(words, ["", *words], [*words[1:], ""], strict=False)
                )
        vocabulary = toxic_docs.keys() | clean_docs.keys()
        rows = [
            (word, None, None, toxic_docs[word], clean_docs[word])
            for word in vocabulary
        ]
        rows += [(*context, 0, 0) for context in contexts]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _is_significant(toxic_rate: float, num_tests: int) -> Column:
    """Apply a binomial likelihood-ratio test corrected for multiple testing, plus ``MIN_LIFT``."""
    toxic, clean = F.col("toxic"), F.col("clean")

    def llr_term(count: Column, rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / ((toxic + clean) * rate))
        ).otherwise(0)

    passes_test = llr_term(toxic, toxic_rate) + llr_term(
        clean, 1 - toxic_rate
    ) >= math.log(num_tests)
    return passes_test & (toxic * (1 - toxic_rate) >= MIN_LIFT * toxic_rate * clean)
