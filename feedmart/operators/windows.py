"""Bounded lookback windows over skewed partitions that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedmart.operators.frames import union_all
from feedmart.operators.skew import find_hot_keys

MAX_SEGMENTS = 1024


def with_lookback_column(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Column,
    window_fn: Callable[[WindowSpec], Column],
    reach: int,
    among: Column | None = None,
) -> DataFrame:
    """Add ``window_fn(window)``, partitioned by ``partition_by`` and sorted by a unique ``order_by``.

    The column may depend only on the current row and the last ``reach`` preceding rows that satisfy
    ``among``. This lets a hot partition be split into evenly sized segments, with those lookback
    rows replicated from earlier segments into later ones.
    """
    hot = find_hot_keys(df, partition_by)
    if not hot.hashes:
        return df.select(
            "*", window_fn(Window.partitionBy(*partition_by).orderBy(order_by))
        )

    is_hot = hot.contains(partition_by)
    segment = F.col("_stretch")
    num_segments = min(hot.salts, MAX_SEGMENTS)
    quantiles = [i / num_segments for i in range(1, num_segments)]
    (boundaries,) = (
        df.filter(is_hot).agg(F.percentile_approx(order_by, quantiles)).first()
    )
    segment_index = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < order_by)
    )
    segmented = df.withColumn("_stretch", F.when(is_hot, segment_index).otherwise(0))

    segment_window = Window.partitionBy(*partition_by, segment)
    lookback_rows = (
        (segmented if among is None else segmented.filter(among))
        .filter(is_hot & (segment < len(boundaries)))
        .withColumn(
            "_from_end", F.row_number().over(segment_window.orderBy(order_by.desc()))
        )
        .filter(F.col("_from_end") <= reach)
        .withColumn(
            "_stretch", F.explode(F.sequence(segment + 1, F.lit(len(boundaries))))
        )
    )
    return (
        union_all([segmented, lookback_rows])
        .select("*", window_fn(segment_window.orderBy(order_by)))
        .filter(F.col("_from_end").isNull())
        .drop("_stretch", "_from_end")
    )
