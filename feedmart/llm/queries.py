"""Jobs that run the operators on a data directory with the production parameters.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as
``<name>.parquet``. A 20% holdout set is excluded from classifier training for use in evaluation.
"""

from __future__ import annotations

import os
import warnings
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.credentials import BASE_KINDS, find_secrets
from feedmart.llm.decontamination import find_contamination
from feedmart.llm.extraction import extract_main_text
from feedmart.llm.guessing import load_vocabulary_words
from feedmart.llm.language import fit_language_model, identify_language
from feedmart.llm.licenses import scan_licenses
from feedmart.llm.mixing import mix_sources
from feedmart.llm.near_duplicates import mark_near_duplicates
from feedmart.llm.pseudonyms import pseudonymize
from feedmart.llm.quality import assess_quality, fit_quality_model
from feedmart.llm.toxicity import fit_toxicity_model, score_toxicity
from feedmart.llm.training import is_holdout

MIX_OPTIONS = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.feedmart.pseudonyms.secret"
DEMO_PSEUDONYM_KEY = "for trial runs only"

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# DuckDB SQL reference implementation that the tests compare benchmark_overlap against.
BENCHMARK_OVERLAP_SQL = (
    resources.files(__package__) / "sql/benchmark_overlap.sql"
).read_text()


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"set {PSEUDONYM_KEY_CONF}, or anyone can undo the pseudonyms", stacklevel=2
        )
    return key or DEMO_PSEUDONYM_KEY


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, predicted label and number of matched clauses."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~is_holdout())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_holdout().alias("held_out"),
        "score",
        "predicted",
        F.size("clauses").cast("long").alias("n_clauses"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars", "n_blocks")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated licenses and their most restrictive terms."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "terms",
        "whole_text",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matched items."""
    docs, benchmark = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_scan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of base kinds.

    A span covers the whole match, so for an assignment it starts at the variable name.

    The dictionary used to estimate guessability is the vocabulary in ``tokenizer_dir``, which
    defaults to the ``TOKENIZER_DIR`` environment variable. If neither is set, the dictionary
    contains only the most common passwords.
    """
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    vocabulary = (
        load_vocabulary_words(f"{vocabulary_dir}/{VOCABULARY_FILE}")
        if vocabulary_dir
        else ()
    )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_span(secret: Column) -> Column:
        return F.concat_ws(":", secret.kind, secret.match_start, secret.end)

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(F.transform(secrets, format_span), ",")

    return find_secrets(read(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_secrets(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        F.array_max("secrets.bits").alias("max_bits"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, filter flags and calibrated quality probability."""
    docs = read(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read(spark, data_dir, "labels").filter(~is_holdout())
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(docs, model).select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count across all copies, and its source's target."""
    mixed_docs = mix_sources(read(spark, data_dir, "documents"), **MIX_OPTIONS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed_docs.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the PII types that were replaced."""
    return pseudonymize(
        read(spark, data_dir, "documents"), get_pseudonym_key(spark)
    ).select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_pii"),
        F.array_join("pii_kinds", ",").alias("pii_kinds"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return mark_near_duplicates(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read(spark, data_dir, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~is_holdout()))
    )
    return predictions.select(
        "doc_id", is_holdout().alias("held_out"), "lang_pred", "score"
    )
