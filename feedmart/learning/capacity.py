"""Capacity planning from the audit history: load duration models and feed volume forecasts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.functions.measures import MICROS_PER_DAY, is_finite, micros_between
from feedmart.model import LAKE_AUDIT, ETL_TIMESTAMP_COLUMN
from feedmart.operators.skew import skew_join
from feedmart.plans.audit import filter_lake_steps
from feedmart.reports.runs import FEED_KEY, DURATION_COLUMN, RECORD_COUNT_COLUMN
from feedmart.sources.dataset import read_table

DEFAULT_CUTOFF = datetime(2024, 2, 23, tzinfo=UTC)

# Lag, in loads, over which growth is measured: one week for a daily feed.
TREND_STEP = 7
# Spark's percentile requires integer weights. They decay from about this value to a minimum of 1.
MAX_RECENCY_WEIGHT = 1_000_000


def fit_load_times(audit: DataFrame) -> DataFrame:
    """Fit a least-squares regression of load minutes on record count for each lake table."""
    counts_vary = F.min(RECORD_COUNT_COLUMN) < F.max(RECORD_COUNT_COLUMN)
    durations_vary = F.min(DURATION_COLUMN) < F.max(DURATION_COLUMN)
    slope = F.when(
        durations_vary, F.regr_slope(DURATION_COLUMN, RECORD_COUNT_COLUMN)
    ).otherwise(0.0)
    return (
        audit.filter((F.col(RECORD_COUNT_COLUMN) > 0) & is_finite(DURATION_COLUMN))
        .groupBy("table_name")
        .agg(
            F.count("*").alias("loads"),
            F.when(
                counts_vary, F.regr_intercept(DURATION_COLUMN, RECORD_COUNT_COLUMN)
            ).alias("intercept_min"),
            F.when(counts_vary, slope).alias("min_per_record"),
            F.when(
                counts_vary & durations_vary,
                F.regr_r2(DURATION_COLUMN, RECORD_COUNT_COLUMN),
            ).alias("r_squared"),
        )
    )


def load_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model load duration against feed size for each lake table, to plan the batch window."""
    return fit_load_times(read_table(spark, data_dir, LAKE_AUDIT))


def fit_volume_trends(
    audit: DataFrame,
    cutoff: datetime,
    trend_half_life: float = 10,
    level_half_life: float = 2.5,
) -> DataFrame:
    """Estimate each feed's record count at ``cutoff`` (``level``) and daily growth (``slope``).

    Both are weighted medians over all successful loads before the cutoff, so they are robust to a
    duplicated or truncated download. Weights decay exponentially, with half-lives measured in
    loads. Feeds with insufficient history get a slope of 0.
    """
    recency_window = Window.partitionBy(*FEED_KEY).orderBy(F.desc(ETL_TIMESTAMP_COLUMN))
    day = F.col("day")
    record_count = F.col(RECORD_COUNT_COLUMN)
    growth = (record_count - F.lead(record_count, TREND_STEP).over(recency_window)) / (
        day - F.lead(day, TREND_STEP).over(recency_window)
    )

    def weighted_median(value: Column | str, half_life: float) -> Column:
        weight = 1 + F.floor(MAX_RECENCY_WEIGHT * F.pow(0.5, F.col("age") / half_life))
        return F.percentile(value, 0.5, weight)

    slope = weighted_median("growth", trend_half_life).over(
        Window.partitionBy(*FEED_KEY)
    )
    level = weighted_median(record_count - F.col("slope") * day, level_half_life)
    return (
        _get_successful_loads(audit, cutoff)
        .filter(F.col(ETL_TIMESTAMP_COLUMN) < F.lit(cutoff))
        .withColumns({"age": F.row_number().over(recency_window) - 1, "growth": growth})
        .withColumn("slope", F.coalesce(slope, F.lit(0.0)))
        .groupBy(*FEED_KEY)
        .agg(level.alias("level"), F.max("slope").alias("slope"))
    )


def forecast_volumes(audit: DataFrame, cutoff: datetime) -> DataFrame:
    """Return actual and forecast record counts for successful loads at or after the cutoff."""
    forecast = F.col("level") + F.col("slope") * F.col("day")
    holdout = _get_successful_loads(audit, cutoff).filter(
        F.col(ETL_TIMESTAMP_COLUMN) >= F.lit(cutoff)
    )
    return skew_join(holdout, fit_volume_trends(audit, cutoff), FEED_KEY).select(
        *FEED_KEY,
        ETL_TIMESTAMP_COLUMN,
        F.col(RECORD_COUNT_COLUMN).alias("actual"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
    )


def feed_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each feed's record count after a cutoff from its earlier history."""
    return forecast_volumes(read_table(spark, data_dir, LAKE_AUDIT), cutoff)


def _get_successful_loads(audit: DataFrame, cutoff: datetime) -> DataFrame:
    day_offset = micros_between(F.lit(cutoff), ETL_TIMESTAMP_COLUMN) / MICROS_PER_DAY
    return (
        filter_lake_steps(audit)
        .filter(F.col(RECORD_COUNT_COLUMN) > 0)
        .withColumn("day", day_offset)
    )
