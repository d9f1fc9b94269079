"""Distinct counts and running totals that avoid shuffling a large group into a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.columns import bit_mask
from feedmart.operators.skew import is_broadcastable
from feedmart.scratch import materialize


def line_bitmap_bucket() -> Column:
    """Return the bitmap bucket for ``line_no``. Each bucket covers 64 line numbers."""
    return F.shiftright("line_no", 6).alias("word")


def line_bitmap_agg(condition: Column) -> Column:
    """Aggregate line numbers matching a condition into a bitmap per :func:`line_bitmap_bucket`."""
    return F.bit_or(F.when(condition, bit_mask(F.col("line_no"))).otherwise(0))


def count_distinct_lines(
    lines_df: DataFrame, download_key_cols: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count the distinct ``line_no`` values matching each condition, per download.

    Bitmaps deduplicate redelivered lines, so only one row per 64 lines is shuffled,
    and the buckets of a large download are distributed across all tasks.
    """
    bitmaps_df = lines_df.groupBy(*download_key_cols, line_bitmap_bucket()).agg(
        *(
            line_bitmap_agg(condition).alias(name)
            for name, condition in conditions.items()
        )
    )
    return bitmaps_df.groupBy(*download_key_cols).agg(
        *(F.sum(F.bit_count(name)).alias(name) for name in conditions)
    )


def running_total(
    df: DataFrame, value: Column, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_total``: the cumulative sum of ``value`` within each group, including ties."""
    return running_totals(df, {"running_total": value}, group_cols, order_cols)


def running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a :func:`running_total` column for each named expression in ``values``.

    Unless the input is known to be small, it is first range-partitioned into even blocks. These
    are materialized because Spark may choose different boundaries on each recomputation.
    """
    if is_broadcastable(df):
        window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        return df.withColumns(
            {name: F.sum(value).over(window) for name, value in values.items()}
        )
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "block", F.spark_partition_id()
    )
    return blockwise_running_totals(
        materialize(partitioned_df), values, group_cols, "block", order_cols
    ).drop("block")


def blockwise_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    group_cols: Sequence[str],
    block_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Compute :func:`running_totals` for data in consecutive blocks, such as sorted files.

    Each block is summed independently and offset by the totals of the preceding blocks, so a task
    processes either one block or one row per block.
    """
    block_keys = [*group_cols, block_col]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = (
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
        for name in values
    )
    offsets_df = (
        df.groupBy(*block_keys)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(*block_keys, F.struct(*preceding_totals).alias("offset"))
    )
    block_window = Window.partitionBy(*block_keys).orderBy(*order_cols)
    return (
        df.withColumns(
            {name: F.sum(value).over(block_window) for name, value in values.items()}
        )
        .join(offsets_df, block_keys)
        .withColumns({name: F.col(name) + F.col("offset")[name] for name in values})
        .drop("offset")
    )
