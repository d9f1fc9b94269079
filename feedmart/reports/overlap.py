"""Feed overlap and coverage reports, for detecting mirrors and choosing subscriptions.

Each feed is represented by its set of distinct hosts across all archived runs.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmart.model import BIGINT, FEED_LINES, FEED_RESPONSES, INT, TEXT
from feedmart.operators.cover import greedy_cover
from feedmart.operators.frames import create_local_df, union_with_label
from feedmart.operators.listings import get_source_host_pairs, listings
from feedmart.operators.minhash import estimate_similar_pairs
from feedmart.operators.records import filter_successful_downloads, split_bodies
from feedmart.operators.similarity import SetIndex
from feedmart.operators.skew import measured, skew_join
from feedmart.scratch import materialize
from feedmart.sources.dataset import read_table

PICK_SCHEMA = (
    StructType()
    .add("pick", INT)
    .add("source", TEXT)
    .add("new_hosts", BIGINT)
    .add("covered_hosts", BIGINT)
)


def measure_uniqueness(lines: DataFrame) -> DataFrame:
    """Count the total and exclusive hosts per source, including sources that always failed."""
    pairs = get_source_host_pairs(lines)
    by_host = pairs.groupBy("host").agg(
        F.min("source").alias("source"), F.count("*").alias("feeds")
    )
    frames = {
        "any": lines,
        "host": pairs,
        "unique": by_host.filter(F.col("feeds") == 1),
    }
    host_count = F.count_if(F.col("part") == "host")
    unique_count = F.count_if(F.col("part") == "unique")
    return (
        union_with_label(
            {label: df.select("source") for label, df in frames.items()}, "part"
        )
        .groupBy("source")
        .agg(
            host_count.alias("hosts"),
            unique_count.alias("unique_hosts"),
            F.try_divide(unique_count, host_count).alias("unique_share"),
        )
    )


def feed_unique_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many hosts are exclusive to each feed and would be lost by dropping it."""
    return measure_uniqueness(read_table(spark, data_dir, FEED_LINES))


def find_overlaps(lines: DataFrame, threshold: float) -> DataFrame:
    """Return source pairs whose host sets have a Jaccard similarity of at least ``threshold``."""
    shared = F.col("shared_hosts")
    pairs = SetIndex.build(get_source_host_pairs(lines), threshold).similar_pairs()
    return pairs.withColumn(
        "similarity", shared / (F.col("hosts_a") + F.col("hosts_b") - shared)
    )


def feed_overlap(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find all pairs of feeds that share at least ``threshold`` of their combined hosts."""
    return find_overlaps(read_table(spark, data_dir, FEED_LINES), threshold)


def find_families(lines: DataFrame, threshold: float) -> DataFrame:
    """Return each non-empty source with its family ID (the minimum source) and family size."""
    members = measured(
        SetIndex.build(get_source_host_pairs(lines), threshold).families()
    )
    family_sizes = members.groupBy("family").agg(F.count("*").alias("family_size"))
    return skew_join(members, family_sizes, ["family"]).select(
        "source", "family", "family_size"
    )


def feed_families(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Cluster feeds into families of mirrors and direct or transitive forks."""
    return find_families(read_table(spark, data_dir, FEED_LINES), threshold)


def choose_feeds(lines: DataFrame, max_feeds: int) -> DataFrame:
    """Select up to ``max_feeds`` sources greedily, with their marginal and cumulative coverage."""
    pairs = materialize(get_source_host_pairs(lines))
    selected = greedy_cover(pairs, max_feeds)
    coverage = accumulate(feed.new_hosts for feed in selected)
    rows = [
        (n, *feed, total)
        for n, (feed, total) in enumerate(zip(selected, coverage), start=1)
    ]
    total_hosts = pairs.agg(F.count_distinct("host")).scalar()
    return create_local_df(lines.sparkSession, rows, PICK_SCHEMA).withColumn(
        "covered_share", F.col("covered_hosts") / total_hosts
    )


def greedy_feed_cover(spark: SparkSession, data_dir: str, picks: int = 10) -> DataFrame:
    """Select feeds to subscribe to by greedy set cover, each adding the most uncovered hosts."""
    return choose_feeds(read_table(spark, data_dir, FEED_LINES), picks)


def find_mirrors(responses: DataFrame, threshold: float, min_hosts: int) -> DataFrame:
    """Find similar source pairs with MinHash, excluding very small sets such as error pages."""
    lines = split_bodies(
        filter_successful_downloads(responses, "body").select(
            "source", "status", "body"
        )
    )
    return estimate_similar_pairs(listings(lines, "source"), threshold, min_hosts)


def approx_mirror_feeds(
    spark: SparkSession, data_dir: str, threshold: float = 0.7, min_hosts: int = 10
) -> DataFrame:
    """Cheaply detect near-duplicate feeds among the current downloads before loading them.

    The default threshold allows for estimation error around a true similarity of 0.8.
    """
    return find_mirrors(
        read_table(spark, data_dir, FEED_RESPONSES), threshold, min_hosts
    )
