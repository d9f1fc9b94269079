"""Data quality reports for the lake, which is loaded without syntax validation.

A ``lake`` argument is the union of the lake tables, labeled by ``table_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.columns import evaluate_once
from feedmart.functions.hosts import (
    IP_ADDRESS_PATTERN,
    SINKHOLE_ADDRESSES,
    address_shape,
    drop_trailing_dot,
    host_fault,
    matches,
    normal_form,
)
from feedmart.functions.keys import null_to_blank
from feedmart.model import ADS, MALWARE, ETL_TIMESTAMP_COLUMN
from feedmart.operators.skew import measured, prefilter_by_keys
from feedmart.sources.dataset import read_lake, read_table


def profile_addresses(ads: DataFrame) -> DataFrame:
    """Return the format, row count, distinct URL count and latest ETL timestamp per address.

    Null addresses are treated as ``''``. Pre-aggregating by address and URL reduces skew from the
    few addresses that account for most rows.
    """
    ip_url_stats = ads.groupBy(null_to_blank("ip").alias("ip"), "url").agg(
        F.count("*").alias("rows"),
        F.max(ETL_TIMESTAMP_COLUMN).alias(ETL_TIMESTAMP_COLUMN),
    )
    return ip_url_stats.groupBy("ip").agg(
        address_shape(F.col("ip")).alias("shape"),
        F.sum("rows").alias("row_count"),
        F.count("url").alias("url_count"),
        F.max(ETL_TIMESTAMP_COLUMN).alias("last_seen"),
    )


def address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the lake's ``ip`` values by format to show how many are not IP addresses."""
    return profile_addresses(read_table(spark, data_dir, ADS.lake))


def find_redirects(lake: DataFrame) -> DataFrame:
    """Return URLs mapped to a non-sinkhole IP, flagging those also blocked as ads or malware."""
    ip = null_to_blank("ip")
    is_blocked = ip.isin("", *SINKHOLE_ADDRESSES)
    rows_with_url = lake.filter(F.col("url") != "")
    redirects = measured(
        rows_with_url.filter(~is_blocked & matches(ip, IP_ADDRESS_PATTERN))
        .groupBy("url")
        .agg(
            F.count_distinct("ip").alias("redirect_count"),
            F.min("ip").alias("first_redirect"),
        )
    )
    listing_flags = (
        prefilter_by_keys(rows_with_url, redirects, ["url"])
        .groupBy("url")
        .agg(
            F.bool_or(is_blocked & (F.col("table_name") == ADS.name)).alias(
                "also_blocked"
            ),
            F.bool_or(F.col("table_name") == MALWARE.name).alias("in_malware"),
        )
    )
    return redirects.join(listing_flags, "url")


def redirected_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts redirected to a non-sinkhole IP, which may indicate a hijacked or misused feed."""
    return find_redirects(read_lake(spark, data_dir))


def find_spelling_variants(lake: DataFrame) -> DataFrame:
    """Return the normalized hostnames shared by two or more distinct URLs."""
    url = F.col("url")
    return (
        lake.filter(url.isNotNull())
        .select(url)
        .distinct()
        .withColumn("normal_form", normal_form(url))
        .groupBy("normal_form")
        .agg(
            F.count("*").alias("spellings"),
            F.min(url).alias("first_spelling"),
            F.max(url).alias("last_spelling"),
            F.bool_or(url == F.col("normal_form")).alias("has_normal_form"),
        )
        .filter(F.col("spellings") > 1)
    )


def host_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts stored under multiple spellings, each of which gets its own warehouse key."""
    return find_spelling_variants(read_lake(spark, data_dir))


def find_malformed_hosts(lake: DataFrame) -> DataFrame:
    """Return each table's invalid hostnames. Valid rows are filtered out before the shuffle."""
    return (
        lake.select("table_name", null_to_blank("url").alias("url"))
        .withColumn("name", drop_trailing_dot(F.col("url")))
        .withColumn("reason", evaluate_once(host_fault(F.col("name"))))
        .filter(F.col("reason").isNotNull())
        .groupBy("table_name", "url", "reason")
        .agg(F.count("*").alias("row_count"))
    )


def malformed_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored URLs that are not valid hostnames, with the reason for each."""
    return find_malformed_hosts(read_lake(spark, data_dir))
