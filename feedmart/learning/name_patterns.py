"""Cluster hosts by hostname pattern.

Each hostname is tokenized, excluding its top-level domain. Words that occur in far more hostnames
than expected by chance are mined from the data as keywords, without a dictionary. A host's pattern
keeps those keywords and replaces every other token with a placeholder for its type, such as
``login.{word}-verify`` for a phishing campaign or ``{random}`` for generated names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.columns import evaluate_once
from feedmart.functions.hosts import host_fault, matches, normal_form
from feedmart.model import MALWARE
from feedmart.operators.skew import measured, skew_join
from feedmart.scratch import materialize
from feedmart.sources.dataset import read_table

# Matches a word before a trailing number, any other run between separators, or a separator.
TOKEN_PATTERN = r"[a-z]++(?=[0-9]++(?![^.-]))|[^.-]+|[.-]"
WORD_PATTERN = r"\p{L}{3,}"
# Matches everything before the last label that contains a placeholder.
LEADING_LABELS_PATTERN = r"\A.*\.(?=[^.]*\{)"

# A keyword needs a minimum hostname count and a minimum lift over the baseline for its length.
# The baseline is smoothed towards 1 by PRIOR_WORDS pseudo-words that each occur in one hostname.
MIN_NAMES = 5
MIN_KEYWORD_LIFT = 5
PRIOR_WORDS = 20

# Real words rarely contain embedded digits, long consonant runs or rare consonant clusters.
UNPRONOUNCEABLE_PATTERN = (
    r"[0-9][a-z]|[b-df-hj-np-tv-xz]{4}|[jqvwxz][b-df-hj-np-tv-xz]{2}|q[^u]"
)


def tokenize_hostnames(hosts: DataFrame) -> DataFrame:
    """Explode each distinct non-empty ``url`` into ``token`` rows, or one row with its ``fault``."""
    name, fault = F.col("name"), F.col("fault")
    stripped_name = F.when(
        fault.isNull(), F.regexp_replace(name, r"\Awww\.(?=.*\.)|\.[^.]*\z", "")
    )
    tokens = F.posexplode_outer(
        F.regexp_extract_all(stripped_name, F.lit(TOKEN_PATTERN), 0)
    )
    return (
        hosts.filter(F.col("url") != "")
        .select("url")
        .distinct()
        .withColumn("name", evaluate_once(normal_form(F.col("url"))))
        .withColumn(
            "fault", evaluate_once(F.nullif(host_fault(name), F.lit("non_ascii")))
        )
        .select("url", "fault", tokens.alias("place", "token"))
    )


def find_keywords(tokens: DataFrame) -> DataFrame:
    """Return words whose hostname count far exceeds the geometric mean for their length.

    Adding unrelated hosts does not raise that mean, so no campaign is lost as the table grows.
    """
    name_count = F.col("names")
    word_counts = materialize(
        tokens.filter(matches(F.col("token"), WORD_PATTERN))
        .groupBy("token", F.length("token").alias("length"))
        .agg(F.count_distinct("url").alias("names"))
    )
    baseline = F.exp(F.sum(F.log(name_count)) / (F.count("*") + PRIOR_WORDS)).alias(
        "usual"
    )
    with_baseline = skew_join(
        word_counts, measured(word_counts.groupBy("length").agg(baseline)), ["length"]
    )
    threshold = F.greatest(F.lit(MIN_NAMES), MIN_KEYWORD_LIFT * F.col("usual"))
    return with_baseline.filter(name_count >= threshold).select("token")


def extract_name_patterns(hosts: DataFrame) -> DataFrame:
    """Derive a ``pattern`` for each distinct non-empty ``url`` from its name or its ``fault``."""
    tokens = materialize(tokenize_hostnames(hosts))
    keywords = measured(find_keywords(tokens).withColumn("keyword", F.col("token")))
    part = F.coalesce("keyword", _classify_token(F.col("token"))).alias("part")
    parts = F.sort_array(F.collect_list(F.struct("place", part)))["part"]
    pattern = F.coalesce(
        F.concat(F.lit("{"), "fault", F.lit("}")), F.array_join(parts, "")
    )
    with_keywords = skew_join(tokens, keywords, ["token"], "left")
    return with_keywords.groupBy("url", "fault").agg(pattern.alias("pattern"))


def find_families(host_patterns: DataFrame) -> DataFrame:
    """Return each ``pattern`` with its ``family`` and ``family_size``.

    A prefix of leading labels stays in the family if it mostly occurs with this one pattern.
    Generic prefixes, such as ``cdn``, are dropped because they would only split families.
    """
    pattern = F.col("pattern")
    prefix = F.col("lead")
    host_count = F.col("hosts")
    grouped = host_patterns.groupBy(
        pattern, F.regexp_extract(pattern, LEADING_LABELS_PATTERN, 0).alias("lead")
    )
    pattern_counts = materialize(grouped.agg(F.count("*").alias("hosts")))
    prefix_counts = measured(
        pattern_counts.groupBy(prefix).agg(F.sum(host_count).alias("led"))
    )
    is_dominant = (host_count >= MIN_NAMES) & (2 * host_count > F.col("led"))
    family = F.when(is_dominant, pattern).otherwise(
        F.substr(pattern, F.length(prefix) + 1)
    )
    members = materialize(
        skew_join(pattern_counts, prefix_counts, ["lead"]).withColumn("family", family)
    )
    family_sizes = measured(
        members.groupBy("family").agg(F.sum(host_count).alias("family_size"))
    )
    return skew_join(members, family_sizes, ["family"]).select(
        pattern, "family", "family_size"
    )


def cluster_names(hosts: DataFrame) -> DataFrame:
    """Return each distinct non-empty ``url`` with its ``family``, ``kind`` and ``family_size``.

    The kind is ``campaign`` (a keyword outside the shared parent domain), ``generated`` (random
    letters), ``address``, ``malformed`` or ``plain``.
    """
    host_patterns = materialize(extract_name_patterns(hosts))
    fault = F.col("fault")
    family = F.col("family")
    subdomain_labels = F.regexp_extract(family, r"\A.*\}[^.]*", 0)
    kind = (
        F.when(fault == "address", "address")
        .when(fault.isNotNull(), "malformed")
        .when(
            F.regexp_replace(subdomain_labels, r"\{[a-z]+\}|[.-]", "") != "", "campaign"
        )
        .when(family.contains("{random}"), "generated")
        .otherwise("plain")
    )
    members = skew_join(
        host_patterns, measured(find_families(host_patterns)), ["pattern"]
    )
    return members.select("url", family, kind.alias("kind"), "family_size")


def malware_name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster malware hosts by hostname pattern so analysts can review them in groups."""
    return cluster_names(read_table(spark, data_dir, MALWARE.lake))


def _classify_token(token: Column) -> Column:
    return (
        F.when(token.isin(".", "-"), token)
        .when(matches(token, "[0-9]+"), "{number}")
        .when(token.rlike(UNPRONOUNCEABLE_PATTERN), "{random}")
        .otherwise("{word}")
    )
