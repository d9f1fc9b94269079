"""Find host sightings that co-occur in time across sources, without a pairwise join.

A range join would be quadratic for a popular host. Instead, time is split into buckets as wide as
the maximum gap. All sightings in the same bucket are within range, and for an adjacent bucket only
the nearest sightings matter. Each bucket therefore needs just four join candidates: its two
earliest and two latest sources. Two are needed because one may be the sighting's own source.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.columns import floor_div
from feedmart.operators.skew import skew_join


def find_cooccurring_sightings(
    sightings_df: DataFrame,
    other_df: DataFrame,
    max_gap: timedelta,
    label_cols: Sequence[str] = (),
) -> DataFrame:
    """Return sightings whose host appears in ``other_df`` from another source within ``max_gap``.

    Both inputs need ``host``, ``source`` and ``landed_at``. A sighting is returned for each
    combination of ``label_cols`` values among its matches. The result may contain duplicates.
    """
    ts_micros = F.unix_micros("landed_at")
    gap_micros = max_gap // timedelta(microseconds=1)
    time_bucket = floor_div(ts_micros, gap_micros).alias("slot")
    is_early = F.col("edge") == "early"
    candidate_ts = F.col("witness_time")
    # Spark applies the rank limit before the shuffle, so skewed buckets are pruned map-side.
    edge_window = Window.partitionBy("host", "slot", *label_cols, "edge").orderBy(
        F.when(is_early, candidate_ts).otherwise(-candidate_ts), "source"
    )
    # Early candidates join to their own bucket and the previous one; late candidates to the next.
    bucket_offsets = F.when(is_early, F.lit([-1, 0])).otherwise(F.lit([1]))
    candidates_df = (
        other_df.groupBy("host", time_bucket, *label_cols, "source")
        .agg(F.min(ts_micros).alias("early"), F.max(ts_micros).alias("late"))
        .unpivot(
            ["host", "slot", *label_cols, "source"],
            ["early", "late"],
            "edge",
            "witness_time",
        )
        .withColumn("place", F.row_number().over(edge_window))
        .filter(F.col("place") <= 2)
        .withColumn("step", F.explode(bucket_offsets))
        .withColumn("slot", F.col("slot") + F.col("step"))
        .select(
            "host", "slot", *label_cols, F.col("source").alias("witness"), candidate_ts
        )
    )
    is_within_gap = F.abs(ts_micros - candidate_ts) <= gap_micros
    return (
        skew_join(
            sightings_df.select("*", time_bucket), candidates_df, ["host", "slot"]
        )
        .filter(is_within_gap & (F.col("source") != F.col("witness")))
        .select(*sightings_df.columns, *label_cols)
    )
