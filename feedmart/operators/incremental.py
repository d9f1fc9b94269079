"""Watermarks, deltas and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.columns import any_of
from feedmart.functions.measures import micros_to_datetime
from feedmart.model import ETL_TIMESTAMP_COLUMN
from feedmart.operators.skew import find_hot_keys, is_broadcastable, skew_join


def with_etl_timestamp(df: DataFrame, run_ts: datetime | None) -> DataFrame:
    """Set the ETL timestamp column to ``run_ts``. All rows of a run share the same timestamp."""
    return df.withColumn(ETL_TIMESTAMP_COLUMN, F.lit(run_ts).cast("timestamp"))


def get_high_watermark(df: DataFrame) -> datetime | None:
    """Return the latest ETL timestamp, or None. A literal value allows predicate pushdown."""
    return micros_to_datetime(
        df.agg(F.unix_micros(F.max(ETL_TIMESTAMP_COLUMN))).first()[0]
    )


def high_watermark_subquery(df: DataFrame) -> Column:
    """Return the latest ETL timestamp as a scalar subquery, for plans that should stay lazy."""
    return df.agg(F.max(ETL_TIMESTAMP_COLUMN)).scalar()


def filter_since_watermark(df: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return rows loaded at or after the watermark, or all timestamped rows if it is None.

    The comparison is inclusive, so rows from the run that set the watermark are reloaded.
    """
    etl_ts = F.col(ETL_TIMESTAMP_COLUMN)
    return df.filter(
        etl_ts.isNotNull() if watermark is None else etl_ts >= F.lit(watermark)
    )


def is_pending(etl_ts: Column, watermark: Column) -> Column:
    """Check whether the next load would include ``etl_ts``, as :func:`filter_since_watermark` does."""
    return etl_ts.isNotNull() & (watermark.isNull() | (etl_ts >= watermark))


def delete_matching(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``target`` rows with no match in ``batch`` on ``key``. Null keys never match."""
    return skew_join(target, batch.select(*key).distinct(), key, "left_anti").select(
        target.columns
    )


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert the distinct rows of ``batch``, replacing all target rows with the same ``key``."""
    return delete_matching(target, batch, key).unionByName(batch.distinct())


def upsert_unique(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert into a table with a unique key, using a single aggregation instead of a join.

    The ``clash`` column flags key conflicts: the batch has differing rows for the key, or the
    target has duplicates of it that the batch does not replace.
    """
    value_columns = [column for column in target.columns if column not in key]
    is_incoming = F.col("arrived")
    row_hash = F.when(is_incoming, F.xxhash64(*value_columns))
    has_conflict = F.coalesce(F.min(row_hash) != F.max(row_hash), F.count("*") > 1)
    value_aggs = (
        F.max_by(column, is_incoming).alias(column) for column in value_columns
    )
    return (
        _union_target_and_batch(target, batch)
        .groupBy(*key)
        .agg(*value_aggs, has_conflict.alias("clash"))
    )


def restamp(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Run :func:`upsert_unique` keyed on every column except the ETL timestamp.

    Intended for tables whose key determines the other values. No string column is aggregated, so
    Spark can use hash aggregation. A key with two different values produces two rows.
    """
    return upsert_unique(
        target,
        batch,
        [column for column in target.columns if column != ETL_TIMESTAMP_COLUMN],
    )


def upsert_latest(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert out-of-order rows, keeping the latest ETL timestamp for each key in the batch.

    The operation is idempotent and independent of batch order.

    A large batch is merged with the target in one pass. Joins are used for a small batch, to avoid
    shuffling the target, and for a target with hot keys, to spread those keys across tasks.
    """
    batch_keys_df = batch.select(*key).distinct()
    hot_keys = None
    if not is_broadcastable(batch_keys_df):
        hot_keys = find_hot_keys(target, key)
        if not hot_keys.hashes:
            return _merge_latest(target, aggregate_max_by_key(batch, key), key)
    matched_df = skew_join(target, batch_keys_df, key, "left_semi", hot=hot_keys)
    unmatched_df = skew_join(target, batch_keys_df, key, "left_anti", hot=hot_keys)
    return unmatched_df.unionByName(
        aggregate_max_by_key(matched_df.unionByName(batch), key)
    ).select(target.columns)


def aggregate_max_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key with the maximum of each non-key column."""
    value_columns = (column for column in df.columns if column not in key)
    return df.groupBy(*key).agg(
        *(F.max(column).alias(column) for column in value_columns)
    )


def _merge_latest(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Perform :func:`upsert_latest` in one target shuffle. The batch must have one row per key."""
    key_window = Window.partitionBy(*key)
    is_incoming = F.col("arrived")
    matched_flag = F.col("touched")
    has_null_key = any_of(F.col(column).isNull() for column in key)
    key_in_batch = F.bool_or(is_incoming).over(key_window) & ~has_null_key
    latest_values = {
        column: F.when(key_in_batch, F.max(column).over(key_window)).otherwise(
            F.col(column)
        )
        for column in target.columns
        if column not in key
    }
    merged_df = _union_target_and_batch(target, batch).withColumns(
        {**latest_values, "touched": key_in_batch}
    )
    return merged_df.filter(is_incoming | ~matched_flag).select(target.columns)


def _union_target_and_batch(target: DataFrame, batch: DataFrame) -> DataFrame:
    stored_df = target.withColumn("arrived", F.lit(False))
    return stored_df.unionByName(batch.withColumn("arrived", F.lit(True)))
