"""License detection by hashing normalized text, using only built-in DataFrame functions.

Normalization lowercases the text, strips punctuation, whitespace, list numbers and copyright
lines, and standardizes spelling variants. The resulting digest is the join key to the known
licenses. Since notices are usually embedded in other text, each full paragraph and line is looked
up too. There is no partial matching, because a modified condition makes it a different license.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.columns import evaluate_once
from feedmart.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LICENSE_CATEGORIES,
    known_licenses,
)
from feedmart.llm.rows import lookup_join

# Matches a copyright statement or list number at the start of a line, after any comment markers.
PREAMBLE_PATTERN = (
    r"(?m)^[^\p{L}\p{N}\n(©]*+(?:"
    r"(?:copyright *+(?:\(c\)|[©0-9\[<{])|©|\(c\) *+[0-9]).*?(?=all rights reserved|$)"
    r"|\(?[0-9][.)](?= +\p{L}))"
)

# Maps spellings that are equivalent in license text to their canonical form.
CANONICAL_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "version": "v",
    "whilst": "while",
}


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return common licenses and notices with columns ``license_id``, ``terms`` and ``text``."""
    entries = F.array(*(F.struct(*map(F.lit, entry)) for entry in known_licenses()))
    entries_df = spark.range(1, numPartitions=1).select(F.inline(entries))
    return entries_df.toDF("license_id", "terms", "text")


def normalize_lines(text: Column) -> Column:
    """Normalize text for matching, keeping only lowercase letters, digits and line feeds."""
    normalized = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), PREAMBLE_PATTERN, ""
    )
    for variant, canonical in CANONICAL_SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(normalized, r"[^a-z\n\p{L}\p{N}]+", "")


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Detect the licenses in each document.

    Returns ``doc_id``, the sorted ``licenses``, their most restrictive ``terms``, and
    ``whole_text``, which is true if the entire document is a license. "All rights reserved" is
    ignored in such documents. ``catalogue`` has the same schema as :func:`built_in_catalogue`.

    Null, empty and unmatched texts get an empty license list and null terms. Texts are never
    truncated. Rows are deduplicated by id and text, even if the id is null. If the same text is
    listed under two licenses, both are returned. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if catalogue is None:
        catalogue = built_in_catalogue(docs.sparkSession)
    license_digests = (
        catalogue.select(
            "license_id",
            "terms",
            evaluate_once(normalize_lines(F.col("text"))).alias("lines"),
        )
        .select(
            "license_id", "terms", _hash_license_text(F.col("lines")).alias("digest")
        )
        .dropna(subset=["license_id", "digest"])
        .distinct()
    )
    lines = F.col("lines")
    is_whole_text = F.col("unit") == 0
    units = F.array_distinct(
        F.concat(F.array(lines), F.split(lines, "\n\n"), F.split(lines, "\n"))
    )
    doc_digests = (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        .select(
            "doc_id",
            "text_key",
            evaluate_once(normalize_lines(F.col("text"))).alias("lines"),
        )
        .select(
            "doc_id", "text_key", F.posexplode_outer(units).alias("unit", "wording")
        )
        .select(
            "doc_id",
            "text_key",
            "unit",
            _hash_license_text(F.col("wording")).alias("digest"),
        )
    )
    is_match = F.col("license_id").isNotNull()
    matches = lookup_join(doc_digests, license_digests, "digest", "left").filter(
        is_whole_text | is_match
    )
    strictness = F.array_position(
        F.lit(list(LICENSE_CATEGORIES)), F.col("terms")
    ).alias("strictness")
    license_match = F.when(is_match, F.struct(strictness, "terms", "license_id"))
    matches_by_doc = matches.groupBy("doc_id", "text_key").agg(
        F.collect_set(license_match).alias("found"),
        F.bool_or(is_whole_text & (F.col("license_id") != ALL_RIGHTS_RESERVED)).alias(
            "whole_text"
        ),
    )
    is_license = F.coalesce("whole_text", F.lit(False))
    valid_matches = F.filter(
        "found", lambda x: ~is_license | (x.license_id != ALL_RIGHTS_RESERVED)
    )
    return matches_by_doc.select(
        "doc_id",
        F.sort_array(F.array_distinct(valid_matches["license_id"])).alias("licenses"),
        F.array_max(valid_matches)["terms"].alias("terms"),
        is_license.alias("whole_text"),
    )


def _hash_license_text(lines: Column) -> Column:
    """Return the SHA-256 digest of normalized text, or null if the text is empty.

    "All rights reserved" is ignored unless it ends the text.
    """
    text = F.regexp_replace(F.replace(lines, F.lit("\n")), "allrightsreserved(?=.)", "")
    return F.when(F.btrim(lines, F.lit("\n")) != "", F.sha2(text, 256))
