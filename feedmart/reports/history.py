"""Listing history, reconstructed from the download archive because the lake overwrites it."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.columns import bit_mask
from feedmart.functions.measures import MICROS_PER_HOUR, micros_between
from feedmart.model import BIGINT, FEED_LINES, HISTORY, TIMESTAMP, Field, Table
from feedmart.operators.frames import union_all
from feedmart.operators.listings import get_latest_snapshots, listings, snapshots
from feedmart.operators.shares import (
    rebalance_by_feed_section,
    hint_shuffle_hash,
    repartition_for_window,
)
from feedmart.operators.skew import measured, skew_join
from feedmart.scratch import resolve_output_folder
from feedmart.sources.dataset import read_table
from feedmart.sources.store import Store

DEFAULT_INSTANT = datetime(2024, 3, 5, 3, 30, tzinfo=UTC)

RANKING_PARTITIONS = 256
SNAPSHOT_KEY = ["source", "snapshot_no"]

LISTING_INTERVALS = Table(
    HISTORY,
    "listing_intervals",
    (
        Field("source"),
        Field("host"),
        Field("valid_from", TIMESTAMP),
        Field("valid_to", TIMESTAMP),
        Field("snapshots", BIGINT),
    ),
    ("source", "host", "valid_from"),
)


def find_intervals(lines: DataFrame) -> DataFrame:
    """Return the intervals of consecutive snapshots in which each source lists each host.

    ``valid_to`` is the time of the first snapshot without the host, or null if it is still listed.
    """
    snapshots_df = measured(snapshots(lines))
    is_start = F.col("is_start")
    snapshot_no = F.col("snapshot_no")
    window = Window.partitionBy("source", "host").orderBy(snapshot_no)
    boundaries = measured(_find_interval_boundaries(lines, snapshots_df))
    with_run_ts = skew_join(
        boundaries, hint_shuffle_hash(snapshots_df), SNAPSHOT_KEY, "left"
    )
    intervals = repartition_for_window(
        with_run_ts, boundaries.count(), "source", "host"
    ).select(
        "source",
        "host",
        F.col("run_ts").alias("valid_from"),
        F.lead("run_ts").over(window).alias("valid_to"),
        (F.lead(snapshot_no).over(window) - snapshot_no)
        .cast("long")
        .alias("snapshots"),
        is_start,
    )
    return intervals.filter(is_start).drop("is_start")


def listing_intervals(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and return the listing intervals for each feed and host."""
    store = Store(spark, resolve_output_folder(spark, location))
    store.replace(
        {LISTING_INTERVALS: find_intervals(read_table(spark, data_dir, FEED_LINES))}
    )
    return store.read(LISTING_INTERVALS)


def measure_churn(lines: DataFrame) -> DataFrame:
    """Count the total, added and removed hosts per snapshot from the interval boundaries."""
    snapshots_df = measured(snapshots(lines))
    window = Window.partitionBy("source").orderBy("run_ts")
    return (
        union_all([snapshots_df, _find_interval_boundaries(lines, snapshots_df)])
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.max("run_ts").alias("run_ts"),
            F.count_if("is_start").alias("added"),
            F.count_if(~F.col("is_start")).alias("removed"),
        )
        .dropna(subset="run_ts")
        .select(
            "source",
            "run_ts",
            F.lag("run_ts").over(window).alias("previous_run"),
            F.sum(F.col("added") - F.col("removed")).over(window).alias("hosts"),
            "added",
            "removed",
        )
    )


def feed_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many hosts each feed adds and drops from one successful download to the next."""
    return measure_churn(read_table(spark, data_dir, FEED_LINES))


def find_changes(lines: DataFrame) -> DataFrame:
    """Return the hosts added to or removed from the merged blocklist in each run.

    ``source_count`` is the number of sources that list an ``added`` host, or previously listed a
    ``removed`` one. If a download fails, the source's previous snapshot still applies.
    """
    delta = F.when(F.col("edge") == "valid_from", 1).otherwise(-1)
    net_delta = F.col("gained")
    source_count = F.col("sources")
    change = F.when(source_count == 0, "removed").when(
        source_count == net_delta, "added"
    )
    return (
        find_intervals(lines)
        .unpivot("host", ["valid_from", "valid_to"], "edge", "run_ts")
        .dropna(subset="run_ts")
        .groupBy("host", "run_ts")
        .agg(F.sum(delta).alias("gained"))
        .withColumn(
            "sources",
            F.sum(net_delta).over(Window.partitionBy("host").orderBy("run_ts")),
        )
        .filter(change.isNotNull())
        .select(
            "run_ts",
            "host",
            change.alias("change"),
            F.abs(net_delta).alias("source_count"),
        )
    )


def blocklist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's changes to the merged blocklist so resolvers can update incrementally."""
    return find_changes(read_table(spark, data_dir, FEED_LINES))


def get_listings_as_of(lines: DataFrame, instant: datetime) -> DataFrame:
    """Return the hosts in each source's latest snapshot, using only lines landed by ``instant``."""
    as_of_ts = F.lit(instant)
    landed_lines = lines.filter(
        (F.col("run_ts") <= as_of_ts) & (F.col("landed_at") <= as_of_ts)
    )
    return (
        listings(get_latest_snapshots(landed_lines), "source", "run_ts")
        .distinct()
        .groupBy("host")
        .agg(
            F.count("*").alias("source_count"),
            F.min("source").alias("first_source"),
            F.max("run_ts").alias("newest_run"),
        )
    )


def blocklist_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = DEFAULT_INSTANT
) -> DataFrame:
    """Reconstruct the blocklist as of a point in time, to explain why a host was blocked."""
    return get_listings_as_of(read_table(spark, data_dir, FEED_LINES), instant)


def rank_hosts(lines: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` hosts per run by source count, breaking ties by hostname.

    The row with a null host is the run total. It counts the run's sources in the same pass and
    always ranks first. No single task processes a whole run: Spark pushes a small rank limit below
    the shuffle, and for a large limit the hosts are first ranked within hash buckets.
    """
    source_count = F.col("source_count")
    window = Window.partitionBy("run_ts").orderBy(
        source_count.desc(), F.asc_nulls_first("host")
    )
    download_key = ["run_ts", "source"]
    counts = (
        listings(lines, *download_key)
        .groupingSets([[*download_key, "host"], download_key], *download_key, "host")
        .agg(F.lit(True).alias("lists"))
        .groupBy("run_ts", "host")
        .agg(F.count("*").alias("source_count"))
    )
    conf = lines.sparkSession.conf
    if top + 1 >= int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        bucket = F.pmod(F.xxhash64("host"), F.lit(RANKING_PARTITIONS))
        bucket_rank = F.row_number().over(window.partitionBy("run_ts", bucket))
        counts = counts.withColumn("place", bucket_rank).filter(
            F.col("place") <= top + 1
        )
    return (
        counts.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= top + 1)
        .select(
            "run_ts",
            (F.col("place") - 1).alias("position"),
            "host",
            source_count,
            (source_count / F.first(source_count).over(window)).alias("source_share"),
        )
        .filter(F.col("position") > 0)
    )


def top_listed_hosts(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Rank the hosts listed by the most feeds in each run."""
    return rank_hosts(read_table(spark, data_dir, FEED_LINES), top)


def measure_lead_lag(lines: DataFrame) -> DataFrame:
    """Measure each source's lag in listing hosts first seen after the archive's earliest run.

    Only hosts listed by at least two sources are included. All sources tied for first count as
    leading.
    """
    first_listed = measured(
        listings(lines, "source", "run_ts")
        .groupBy("host", "source")
        .agg(F.min("run_ts").alias("run_ts"))
    )
    new_hosts = (
        first_listed.groupBy("host")
        .agg(F.min("run_ts").alias("debut"), F.count("*").alias("sources"))
        .filter(
            (F.col("sources") > 1)
            & (F.col("debut") > lines.agg(F.min("run_ts")).scalar())
        )
    )
    lag_micros = micros_between("debut", "run_ts")
    return (
        skew_join(first_listed, measured(new_hosts), ["host"])
        .groupBy("source")
        .agg(
            F.count("*").alias("new_hosts"),
            F.count_if(lag_micros == 0).alias("led_hosts"),
            (F.avg(lag_micros) / MICROS_PER_HOUR).alias("mean_lag_hours"),
        )
    )


def feed_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds list new hosts first and which lag behind."""
    return measure_lead_lag(read_table(spark, data_dir, FEED_LINES))


def _find_interval_boundaries(lines: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Return the ``snapshot_no`` of each interval start and exclusive end, per source and host.

    ``is_start`` marks the starts. The last end may be one past the source's latest snapshot.
    Listings are repartitioned by feed and aggregated into one bitmap word per 64 snapshots before
    the shuffle by host. A boundary is a bit that differs from the previous bit.
    """
    join_keys = ["source", "run_ts"]
    snapshot_no = F.col("snapshot_no")
    # A word's highest bit precedes the next word's lowest bit, so it contributes to both words.
    word_indexes = F.sequence(
        F.shiftright(snapshot_no, 6), F.shiftright(snapshot_no + 1, 6)
    )

    def to_bitmap(position: Column) -> Column:
        in_word = F.shiftright(position, 6) == F.col("word")
        return F.bit_or(F.when(in_word, bit_mask(position)).otherwise(0))

    def is_bit_set(bitmap_col: str) -> Column:
        return F.bit_get(bitmap_col, "offset") == 1

    listings_df = listings(lines, *join_keys, "line_no")
    numbered = skew_join(
        listings_df, hint_shuffle_hash(snapshots_df), join_keys, keys_from=lines
    )
    return (
        rebalance_by_feed_section(numbered)
        .withColumn("word", F.explode(word_indexes))
        .groupBy("source", "host", "word")
        .agg(
            to_bitmap(snapshot_no).alias("listed"),
            to_bitmap(snapshot_no)
            .bitwiseXOR(to_bitmap(snapshot_no + 1))
            .alias("edges"),
        )
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.length(F.bin("edges")) - 1))
        )
        .filter(is_bit_set("edges"))
        .withColumn("snapshot_no", 64 * F.col("word") + F.col("offset"))
        .withColumn("is_start", is_bit_set("listed"))
        .select("source", "host", "snapshot_no", "is_start")
    )
