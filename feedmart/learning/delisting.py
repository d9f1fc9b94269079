"""Predict which hosts a feed will soon delist.

The model trains on each pair of consecutive historical snapshots of a feed, using only features
available at the earlier one. It then scores each feed's latest snapshot before the cutoff.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.learning.scoring import score, train
from feedmart.model import FEED_LINES, FEED_MANIFEST, MALWARE
from feedmart.operators.listings import listings, snapshots
from feedmart.operators.skew import measured, skew_join
from feedmart.scratch import materialize, resolve_output_folder
from feedmart.sources.dataset import read_tables

DEFAULT_CUTOFF = datetime(2024, 3, 5, tzinfo=UTC)

# Smooth each feed's churn rate toward PRIOR_CHURN_RATE, with PRIOR_LISTINGS as the pseudocount.
PRIOR_CHURN_RATE = 0.02
PRIOR_LISTINGS = 50


def build_listing_histories(
    manifest: DataFrame, lines: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return one row per source and host listed before the cutoff.

    ``depth`` counts the source's pre-cutoff snapshots, and ``seen`` holds the ages (0 = latest) of
    those listing the host. ``dropped``, the only column that uses future data, is true if the host
    is absent from the latest post-cutoff snapshot, and null if there is no such snapshot.
    """
    is_before_cutoff = F.col("run_ts") < F.lit(cutoff)
    feed_window = Window.partitionBy("source")
    feed_types = manifest.groupBy("source").agg(
        F.bool_or(F.col("table_name") == MALWARE.name).alias("is_malware")
    )
    feed_snapshots = (
        snapshots(lines)
        .withColumn("depth", F.count_if(is_before_cutoff).over(feed_window))
        .withColumn("goes_on", F.bool_or(~is_before_cutoff).over(feed_window))
        .filter(is_before_cutoff | F.col("next_run").isNull())
        .join(feed_types, "source", "left")
        .drop("previous_run", "next_run")
    )
    join_keys = ["source", "run_ts"]
    age = F.col("depth") - F.col("snapshot_no")
    return (
        skew_join(
            listings(lines, *join_keys),
            measured(feed_snapshots),
            join_keys,
            keys_from=lines,
        )
        .groupBy("source", "host")
        .agg(
            F.collect_set(F.when(is_before_cutoff, age)).alias("seen"),
            F.max("depth").alias("depth"),
            (F.count_if("is_malware") > 0).cast("int").alias("is_malware"),
            F.when(F.max("goes_on"), F.min(is_before_cutoff)).alias("dropped"),
        )
        .filter(F.size("seen") > 0)
    )


def explode_listing_snapshots(histories: DataFrame) -> DataFrame:
    """Explode each listing to one row per snapshot since first seen, with ``age`` and ``is_listed``.

    ``chances`` counts earlier snapshots listing the host, and ``exits`` its delistings so far.
    ``leaves`` is true if the host is absent from the next snapshot, and null for the latest one.
    """
    is_listed = F.col("is_listed")
    history_window = Window.partitionBy("source", "host").orderBy(F.desc("age"))
    return (
        histories.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.array_max("seen")))
        )
        .withColumn("is_listed", F.array_contains("seen", F.col("age")))
        .drop("seen")
        .withColumns(
            {
                "was_listed": F.lag(is_listed).over(history_window),
                "leaves": ~F.lead(is_listed).over(history_window),
            }
        )
        .withColumns(
            {
                "chances": F.count_if("was_listed").over(history_window),
                "exits": F.count_if(F.col("was_listed") & ~is_listed).over(
                    history_window
                ),
            }
        )
    )


def with_listing_features(listing_snapshots: DataFrame) -> DataFrame:
    """Return the active listings at each historical snapshot with point-in-time ``features``.

    The features are the feed's malware flag, the share of the host's feeds that list malware, the
    feed's log churn rate, the share of the host's feeds that have delisted it, and flags for new
    and previously delisted listings.
    """
    delistings = F.col("exits")
    exposures = F.col("chances")
    churn_rate = (F.sum(delistings) + PRIOR_CHURN_RATE * PRIOR_LISTINGS) / (
        F.sum(exposures) + PRIOR_LISTINGS
    )
    feed_stats = listing_snapshots.groupBy("source", "age").agg(
        F.log(churn_rate).alias("turnover")
    )
    host_stats = listing_snapshots.groupBy("host", "age").agg(
        F.avg((~F.col("is_listed")).cast("int")).alias("abandoned"),
        F.avg("is_malware").alias("malware_share"),
    )
    is_new = (exposures == 0) & (F.col("depth") - F.col("age") > 1)
    features = (
        *map(F.col, ("is_malware", "malware_share", "turnover", "abandoned")),
        is_new,
        delistings > 0,
    )
    enriched = skew_join(
        listing_snapshots.filter("is_listed"), measured(feed_stats), ["source", "age"]
    )
    enriched = skew_join(
        enriched, host_stats, ["host", "age"], keys_from=listing_snapshots
    )
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return enriched.select(*listing_snapshots.columns, vector.alias("features"))


def predict_delisting(
    manifest: DataFrame, lines: DataFrame, cutoff: datetime, location: str
) -> DataFrame:
    """Score the hosts in each feed's latest pre-cutoff snapshot and include the actual outcome."""
    listing_snapshots = materialize(
        explode_listing_snapshots(build_listing_histories(manifest, lines, cutoff))
    )
    is_latest = F.col("age") == 0
    training_data = with_listing_features(listing_snapshots.filter(~is_latest))
    model = train(training_data, "leaves", location, penalty=0.01, iterations=8)
    holdout = with_listing_features(listing_snapshots.filter(is_latest)).filter(
        F.col("dropped").isNotNull()
    )
    return score(holdout.select("source", "host", "dropped", "features"), model)


def delisting_predictor(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict which hosts each feed will soon delist, so they can be given a short TTL."""
    manifest, lines = read_tables(spark, data_dir, (FEED_MANIFEST, FEED_LINES)).values()
    return predict_delisting(
        manifest, lines, cutoff, resolve_output_folder(spark, location)
    )
