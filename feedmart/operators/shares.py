"""Repartitioning helpers for use before operations that hold a partition in memory.

Archives compress so well that a single scan task reads millions of lines. Sorting or aggregating
them map-side takes gigabytes of memory, and reduces little if the task sees each feed only once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.operators.skew import is_broadcastable

# Each feed section spans 65,536 line numbers.
SECTION_BITS = 16

# Target rows per sort task, and maximum build-side rows per partition in a shuffle hash join.
ROWS_PER_SORT = 250_000
MAX_HASHED_ROWS = 1_000_000


def rebalance_partitions(df: DataFrame, *partition_keys: Column | str) -> DataFrame:
    """Rebalance to Spark's advisory partition size, usually co-locating rows with equal keys.

    Partitioning by a hash of the keys, rather than the keys themselves, lets Spark split skewed
    partitions even when an aggregation on the same keys follows.
    """
    rebalanced_df = df.withColumn("_share", F.hash(*partition_keys)).hint(
        "rebalance", F.col("_share")
    )
    return rebalanced_df.drop("_share")


def rebalance_by_feed_section(lines_df: DataFrame) -> DataFrame:
    """Rebalance lines to co-locate each feed's downloads, splitting long feeds into sections."""
    return rebalance_partitions(
        lines_df, "source", F.shiftright("line_no", SECTION_BITS)
    )


def repartition_for_window(
    df: DataFrame, count: int, *partition_keys: str
) -> DataFrame:
    """Repartition for a window over ``partition_keys``, scaling partitions with the row ``count``.

    Spark sizes partitions by compressed bytes and never exceeds ``spark.sql.shuffle.partitions``.
    """
    if count <= ROWS_PER_SORT:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(count / ROWS_PER_SORT), parallelism), *partition_keys
    )


def hint_shuffle_hash(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``lookup_df``, a result of ``measured``, as the build side.

    By default Spark sorts both sides, however much larger the other side is. A lookup with large
    partitions keeps that sort-merge join, because a sort can spill to disk and a hash table cannot.
    """
    num_partitions = int(
        lookup_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if (
        is_broadcastable(lookup_df)
        or lookup_df.count() > num_partitions * MAX_HASHED_ROWS
    ):
        return lookup_df
    return lookup_df.hint("shuffle_hash")
