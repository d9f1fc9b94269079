"""Join strategies for skewed keys.

One feed can be a third of the archive, and three addresses cover most of the lake. A plain
shuffle join would send all rows of such a key to one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.scratch import materialize

# A key is hot if it has more than ROWS_PER_SALT rows. Keys outside the top MAX_HOT_KEYS each hold
# a tiny share of the rows, and are left to Spark's adaptive skew join.
ROWS_PER_SALT = 100_000
MAX_SALTS = 4096
MAX_HOT_KEYS = 500
PROBE_FRACTION = 0.01
ADAPTIVE_SKEW_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)

# When both sides of a join have many rows for a key, one side is split into blocks of this size.
ROWS_PER_BLOCK = 500
MAX_BLOCKS = 256


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent keys, and the number of salt buckets per key."""

    hashes: tuple[int, ...] = ()
    salts: int = 1

    def contains(self, on: Sequence[str]) -> Column:
        """Return a predicate matching rows whose key is hot."""
        return F.xxhash64(*on).isin(*self.hashes)


def is_broadcastable(df: DataFrame) -> bool:
    """True if Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def measured(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get accurate size statistics, unless it is already broadcastable.

    Spark estimates an aggregate of a large table to be large too. Once materialized it may be small
    enough to broadcast, and hot key detection does not recompute its lineage.
    """
    return df if is_broadcastable(df) else materialize(df)


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> HotKeys:
    """Sample the key columns to find keys with too many rows for one task.

    The result affects only partitioning, never which rows a query returns.
    """
    if is_broadcastable(df):
        return HotKeys()
    sample = df.select(F.xxhash64(*on).alias("key")).sample(PROBE_FRACTION, seed=0)
    return _collect_top_hot_keys(
        sample.groupBy("key").count(), ROWS_PER_SALT * PROBE_FRACTION
    )


def is_hot(row_count: Column) -> Column:
    """Return a predicate that is true when a key's ``row_count`` is too large for one task."""
    return row_count > ROWS_PER_SALT


def find_hot_keys_from_counts(key_counts: DataFrame, on: Sequence[str]) -> HotKeys:
    """Like :func:`find_hot_keys`, but use a precomputed ``count`` per key instead of sampling."""
    return _collect_top_hot_keys(
        key_counts.select(F.xxhash64(*on).alias("key"), "count"), ROWS_PER_SALT
    )


def get_microbatch_hot_keys(batch: DataFrame) -> HotKeys | None:
    """Return the ``hot`` keys for a micro-batch join without sampling, which would recompute it.

    With adaptive skew joins enabled, Spark splits large partitions by shuffle size, so no key needs
    salting. Otherwise return ``None``, and :func:`skew_join` falls back to sampling.
    """
    conf = batch.sparkSession.conf
    return (
        HotKeys()
        if all(conf.get(name) == "true" for name in ADAPTIVE_SKEW_SETTINGS)
        else None
    )


def _collect_top_hot_keys(key_counts: DataFrame, rows_per_salt: float) -> HotKeys:
    hot_counts = key_counts.filter(F.col("count") > rows_per_salt)
    top_keys = hot_counts.orderBy(F.desc("count"), "key").take(MAX_HOT_KEYS)
    if not top_keys:
        return HotKeys()
    num_salts = min(math.ceil(top_keys[0]["count"] / rows_per_salt), MAX_SALTS)
    return HotKeys(tuple(row["key"] for row in top_keys), num_salts)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    hot: HotKeys,
    salt: Column | None = None,
) -> DataFrame:
    """Shuffle join with hot keys salted and their ``lookup`` rows replicated to every salt bucket.

    ``salt`` defaults to the input partition id. That also spreads identical rows and, unlike a
    random salt, is deterministic across task retries.
    """
    if not hot.hashes:
        return df.join(lookup, list(on), how)
    num_salts = F.when(hot.contains(on), hot.salts).otherwise(1)
    salt = F.spark_partition_id() if salt is None else salt
    salted = df.withColumn("_salt", F.pmod(salt, num_salts).cast("int"))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` that has few rows per key.

    The lookup is broadcast if it is small enough; otherwise the hot keys are salted. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``df`` is expensive to compute, pass a
    table with the same key distribution as ``keys_from`` to sample it instead. Passing ``hot``
    skips hot key detection.
    """
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    if hot is None:
        hot = find_hot_keys(df if keys_from is None else keys_from, on)
    return salted_join(df, lookup, on, how, hot)


def prefilter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to ``keys`` if they can be broadcast; otherwise return ``df`` unchanged.

    This is a shuffle-free optimization before an aggregation whose extra groups are dropped later.
    """
    return (
        df.join(F.broadcast(keys), list(on), "left_semi")
        if is_broadcastable(keys)
        else df
    )


def block_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], size_col: str
) -> DataFrame:
    """Inner join on many-to-many keys, where the output may be far larger than the inputs.

    Both sides must have the same ``size_col`` value for a key. The larger it is, the more blocks
    the key's ``left`` rows are hashed into; its ``right`` rows are replicated to every block.
    """
    num_blocks = F.least(F.ceil(F.col(size_col) / ROWS_PER_BLOCK), F.lit(MAX_BLOCKS))
    blocked = left.withColumn("_block", F.pmod(F.xxhash64(*left.columns), num_blocks))
    replicated = right.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    # Force a sort-merge join: a broadcast would leave all blocks in the few tasks that read such
    # a small input.
    return blocked.join(replicated.hint("merge"), [*on, size_col, "_block"]).drop(
        "_block"
    )
