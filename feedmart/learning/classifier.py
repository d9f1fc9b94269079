"""Classify hostnames as malware or advertising, to categorize entries in mixed or new feeds."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.hosts import normal_form
from feedmart.learning.scoring import score, train
from feedmart.model import MALWARE
from feedmart.scratch import materialize, resolve_output_folder
from feedmart.sources.dataset import read_lake

NUM_FEATURES = 1 << 15
HOLDOUT_HASH_DIGITS = ("0", "1", "2")


def with_name_features(urls: DataFrame) -> DataFrame:
    """Add ``features``: hashed words, character trigrams and vowel/consonant 5-grams of ``url``."""
    name = F.col("name")
    normalized = F.regexp_replace(normal_form(F.col("url")), "[0-9]", "0")
    with_boundaries = F.concat(F.lit("^"), normalized, F.lit("$"))
    char_classes = F.regexp_replace(
        F.regexp_replace(name, "[aeiou]", "V"), "[a-z]", "C"
    )
    words = F.regexp_extract_all(name, F.lit("[^a-z]?[a-z]+"), 0)
    terms = F.concat(words, _char_ngrams(name, 3), _char_ngrams(char_classes, 5))
    with_terms = urls.withColumn("name", with_boundaries).select(
        *urls.columns, terms.alias("terms")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(with_terms).drop("terms")


def train_and_score_holdout(lake: DataFrame, location: str) -> DataFrame:
    """Train on the training split of the lake's URLs, publish the model and score the holdout set.

    URLs are split by MD5 hash, so their assignment stays stable as the lake grows.
    """
    examples = materialize(
        lake.filter(F.col("url") != "")
        .groupBy("url")
        .agg(F.bool_or(F.col("table_name") == MALWARE.name).alias("is_malware"))
    )
    is_holdout = F.substring(F.md5("url"), 1, 1).isin(*HOLDOUT_HASH_DIGITS)
    training_data = with_name_features(examples.filter(~is_holdout))
    model = train(training_data, "is_malware", location, penalty=1.0, iterations=10)
    return score(with_name_features(examples.filter(is_holdout)), model)


def malware_host_classifier(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Train a malware vs. advertising hostname classifier and score the holdout URLs."""
    return train_and_score_holdout(
        read_lake(spark, data_dir), resolve_output_folder(spark, location)
    )


def _char_ngrams(text: Column, size: int) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
