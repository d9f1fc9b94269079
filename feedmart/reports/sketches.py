"""Approximate archive-wide statistics using mergeable sketches, without shuffling host rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from feedmart.functions.hosts import last_labels
from feedmart.model import FEED_LINES, HISTORY, TIMESTAMP, Field, Table
from feedmart.operators.listings import listings
from feedmart.scratch import materialize, resolve_output_folder
from feedmart.sources.dataset import read_table
from feedmart.sources.store import Store

# 2 ** 14 HyperLogLog registers: at most 16 KiB per run, with a standard error of 0.8 percent.
SKETCH_PRECISION = 14

# Pre-aggregate per-task sketches into this many groups, so that no single task merges them all.
MERGE_GROUPS = 256

HOST_SKETCHES = Table(
    HISTORY,
    "host_sketches",
    (Field("run_ts", TIMESTAMP), Field("sketch", BinaryType())),
    ("run_ts",),
)


def extend_host_sketches(store: Store, lines_df: DataFrame) -> None:
    """Idempotently merge the hosts in ``lines_df`` into each run's stored HyperLogLog sketch."""
    store.create([HOST_SKETCHES])
    partial_sketches_df = (
        listings(lines_df, "run_ts", _merge_group())
        .groupBy("run_ts", "merge_group")
        .agg(F.hll_sketch_agg("host", SKETCH_PRECISION).alias("sketch"))
        .drop("merge_group")
    )
    all_sketches_df = store.read(HOST_SKETCHES).unionByName(partial_sketches_df)
    merged_df = all_sketches_df.groupBy("run_ts").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    store.replace({HOST_SKETCHES: merged_df})


def estimate_hosts(sketches_df: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct host counts from one sketch per run."""
    # An unpartitioned window is safe: it holds a few kilobytes per run, regardless of run size.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("run_ts"))
    return sketches_df.select(
        "run_ts",
        F.hll_sketch_estimate("sketch").alias("run_hosts"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_hosts"),
    )


def approx_distinct_hosts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate the number of distinct hosts per run and cumulatively across runs.

    Sketches are persisted at ``location``, so subsequent calls only need the lines of new runs.
    """
    store = Store(spark, resolve_output_folder(spark, location))
    extend_host_sketches(store, read_table(spark, data_dir, FEED_LINES))
    return estimate_hosts(store.read(HOST_SKETCHES))


def find_heavy_domains(
    lines_df: DataFrame, share: float, tolerance: float
) -> DataFrame:
    """Return all domains with at least ``share`` of listings, and none below ``share - tolerance``.

    Each merge group reports its top-k domains from a frequent-items sketch. A domain outside the
    top k has at most ``tolerance / 4`` of that group's listings, and the sketch error is smaller
    than that, so the error of the summed estimates is below ``tolerance / 2``.
    """
    top_k = math.ceil(4 / tolerance)
    domain = last_labels(F.col("host"), 2)
    top_domains = F.call_function(
        "approx_top_k", domain, F.lit(top_k), F.lit(4 * top_k)
    )
    groups_df = materialize(
        listings(lines_df, _merge_group())
        .groupBy("merge_group")
        .agg(F.count("*").alias("all_listings"), top_domains.alias("frequent"))
    )
    min_listings = groups_df.agg(F.sum("all_listings")).scalar() * (
        share - tolerance / 2
    )
    return (
        groups_df.select(F.inline("frequent"))
        .groupBy(F.col("item").alias("domain"))
        .agg(F.sum("count").alias("listings"))
        .filter(F.col("listings") >= min_listings)
    )


def approx_heavy_domains(
    spark: SparkSession, data_dir: str, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find heavy-hitter domains across all listings, such as abused free-hosting services."""
    return find_heavy_domains(read_table(spark, data_dir, FEED_LINES), share, tolerance)


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("merge_group")
