"""Match a DNS lookup log against the blocklist in the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.columns import floor_div, evaluate_once
from feedmart.functions.hosts import MAX_NAME_LENGTH, normal_form
from feedmart.functions.measures import MICROS_PER_DAY
from feedmart.model import ADS, MALWARE, URL_MAPPING
from feedmart.operators.frames import Tables, union_with_label
from feedmart.operators.names import extract_resolvable_names
from feedmart.operators.skew import find_hot_keys_from_counts, salted_join, skew_join
from feedmart.scratch import materialize

WAREHOUSE_TABLES = (URL_MAPPING.table, ADS.fact.table, MALWARE.fact.table)

# Captures the full hostname and each suffix after a dot, provided it has at least two labels.
DOMAIN_SUFFIX_PATTERN = r"(?s)(?<![^.])(?=([^.]+\..+))"


def get_blocked_names(tables: Tables) -> DataFrame:
    """Return each resolvable ``name`` referenced by a fact table, with an ``is_malware`` flag."""
    facts = union_with_label(
        {kind.name: tables[kind.fact.table] for kind in (ADS, MALWARE)}
    )
    keys = facts.groupBy(F.col("hash_key_url").alias("hash_key")).agg(
        F.bool_or(F.col("table_name") == MALWARE.name).alias("is_malware")
    )
    names = extract_resolvable_names(
        tables[URL_MAPPING.table].join(keys, "hash_key"), "is_malware"
    )
    return names.groupBy("name").agg(F.bool_or("is_malware").alias("is_malware"))


def count_lookups_by_category(lookups: DataFrame, tables: Tables) -> DataFrame:
    """Count malware, advertising and allowed lookups per ``client`` and UTC ``day``.

    ``lookups`` has ``client``, ``time`` and ``host`` columns. A blocked name also matches its
    subdomains at any depth, and malware takes precedence over advertising. A null host counts as
    allowed. Each distinct host is classified once, however often it was queried. The log is scanned
    twice, for its hosts and for the counts, but shuffled only once and never materialized.
    """
    # Blocked names never exceed MAX_NAME_LENGTH, so only the end of a host can affect a match.
    truncated_host = F.right(normal_form(F.col("host")), F.lit(MAX_NAME_LENGTH + 1))
    day = F.date_from_unix_date(
        floor_div(F.unix_micros("time"), MICROS_PER_DAY).cast("int")
    )
    normalized = lookups.select(
        "client", "time", evaluate_once(truncated_host).alias("host")
    )
    host_counts = materialize(normalized.groupBy("host").count())
    suffixes = F.explode(F.regexp_extract_all("host", F.lit(DOMAIN_SUFFIX_PATTERN), 1))
    candidates = host_counts.select("host", suffixes.alias("name"))
    matches = skew_join(candidates, materialize(get_blocked_names(tables)), ["name"])
    blocked_hosts = matches.groupBy("host").agg(
        F.bool_or("is_malware").alias("is_malware")
    )
    is_malware = F.col("is_malware")
    hot_keys = find_hot_keys_from_counts(host_counts, ["host"])
    # blocked_hosts grows with the log, so use a sort-merge join instead of broadcasting it.
    return (
        salted_join(normalized, blocked_hosts.hint("merge"), ["host"], "left", hot_keys)
        .groupBy("client", day.alias("day"))
        .agg(
            F.count_if(is_malware).alias("malware_lookups"),
            F.count_if(~is_malware).alias("ads_lookups"),
            F.count_if(is_malware.isNull()).alias("allowed_lookups"),
            F.min(F.when(is_malware, F.col("time"))).alias("first_malware_at"),
        )
    )
