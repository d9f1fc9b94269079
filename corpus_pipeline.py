"""Build a training mix: language filtering, deduplication, decontamination, PII masking, mixing.

Each stage takes the Spark session, the previous stage's output and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.llm.decontamination import drop_contaminated
from feedmart.llm.language import fit_language_model, filter_by_language_score
from feedmart.llm.mixing import mix_sources, replicate_rows
from feedmart.llm.near_duplicates import drop_near_duplicates
from feedmart.llm.pseudonyms import pseudonymize_column
from feedmart.llm.queries import MIX_OPTIONS, get_pseudonym_key, read
from feedmart.llm.training import is_holdout
from feedmart.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or are unrecognized by a model fit on ``docs``."""
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~is_holdout()))
    )


def remove_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII in ``text``. No rows are dropped and ``n_chars`` is not recomputed."""
    return docs.withColumn(
        "text", pseudonymize_column(docs["text"], get_pseudonym_key(spark))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target mix, numbering replicas in ``copy``. Drop documents with no words."""
    return replicate_rows(mix_sources(docs, **MIX_OPTIONS)).drop(
        "source_size", "target", "rate", "copies"
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_duplicates),
    ("decontamination", decontaminate),
    ("pii", hide_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. An empty table produces an empty mix.

    Each stage's output is materialized to shared storage, so executor loss does not recompute it.
    """
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
