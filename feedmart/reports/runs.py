"""Alerts and summaries from the audit history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from feedmart.functions.columns import total
from feedmart.functions.measures import is_finite
from feedmart.model import (
    BLOCKLISTS,
    LAKE,
    LAKE_AUDIT,
    ETL_TIMESTAMP_COLUMN,
    WAREHOUSE,
    WAREHOUSE_AUDIT,
    Model,
)
from feedmart.operators.frames import union_all
from feedmart.operators.windows import with_lookback_column
from feedmart.plans.audit import filter_lake_steps, warehouse_steps
from feedmart.sources.dataset import read_table, read_tables

FEED_KEY = ("table_name", "source")
RECORD_COUNT_COLUMN = "inserting_row_count"
DURATION_COLUMN = "execution_time_min"

PERCENTILES = (50, 90, 99)
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def find_volume_alerts(
    audit_df: DataFrame, lookback: int = 7, min_history: int = 3, factor: float = 2.0
) -> DataFrame:
    """Return loads whose record count is off the feed's trailing average by more than ``factor``.

    Failed loads are excluded from both the alerts and the baseline.
    """
    record_count = F.col(RECORD_COUNT_COLUMN)
    baseline = F.col("baseline")
    alert = F.when(record_count * factor < baseline, "drop").when(
        record_count > baseline * factor, "jump"
    )

    def compute_baseline(window: WindowSpec) -> Column:
        trailing_window = window.rowsBetween(-lookback, -1)
        has_history = F.count("*").over(trailing_window) >= min_history
        return F.when(has_history, F.avg(record_count).over(trailing_window)).alias(
            "baseline"
        )

    loads_df = filter_lake_steps(audit_df).filter(record_count > 0)
    return (
        with_lookback_column(
            loads_df,
            FEED_KEY,
            F.unix_micros(ETL_TIMESTAMP_COLUMN),
            compute_baseline,
            reach=lookback,
        )
        .filter(alert.isNotNull())
        .select(
            *FEED_KEY,
            ETL_TIMESTAMP_COLUMN,
            record_count,
            baseline,
            alert.alias("alert"),
        )
    )


def audit_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loads whose record count is under half or over twice the feed's trailing average."""
    return find_volume_alerts(read_table(spark, data_dir, LAKE_AUDIT))


def find_outages(audit_df: DataFrame) -> DataFrame:
    """Group each feed's consecutive empty loads into outages, keyed by the next successful load."""
    record_count = F.col(RECORD_COUNT_COLUMN)
    succeeded = record_count != 0

    def get_recovery_timestamp(desc_window: WindowSpec) -> Column:
        return (
            F.min(F.when(succeeded, F.col(ETL_TIMESTAMP_COLUMN)))
            .over(desc_window)
            .alias("recovered_at")
        )

    loads_df = filter_lake_steps(audit_df)
    return (
        with_lookback_column(
            loads_df,
            FEED_KEY,
            -F.unix_micros(ETL_TIMESTAMP_COLUMN),
            get_recovery_timestamp,
            reach=1,
            among=succeeded,
        )
        .filter(record_count == 0)
        .groupBy(*FEED_KEY, "recovered_at")
        .agg(
            F.min(ETL_TIMESTAMP_COLUMN).alias("first_run"),
            F.max(ETL_TIMESTAMP_COLUMN).alias("last_run"),
            F.count("*").alias("runs"),
        )
        .select(*FEED_KEY, "first_run", "last_run", "runs", "recovered_at")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consecutive runs in which a feed returned no records, and whether it recovered."""
    return find_outages(read_table(spark, data_dir, LAKE_AUDIT))


def summarize_runs(
    lake_audit_df: DataFrame, warehouse_audit_df: DataFrame, model: Model = BLOCKLISTS
) -> DataFrame:
    """Return feed, record and warehouse step counts, duration and health indicators per run."""
    row_count = F.col("res_row_count")
    prior_runs_window = (
        Window.partitionBy("table_name")
        .orderBy(ETL_TIMESTAMP_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    steps_df = warehouse_steps(warehouse_audit_df).withColumns(
        {
            "shrank": row_count
            < F.last(row_count, ignorenulls=True).over(prior_runs_window),
            "expected": F.col("table_name").isin(
                [table.name for table in model.warehouse]
            ),
        }
    )
    feed_count = F.count_if(F.col("schema") == LAKE)
    return (
        union_all([filter_lake_steps(lake_audit_df), steps_df])
        .groupBy(ETL_TIMESTAMP_COLUMN)
        .agg(
            feed_count.alias("feeds"),
            F.count_if(F.col(RECORD_COUNT_COLUMN) == 0).alias("empty_feeds"),
            total(RECORD_COUNT_COLUMN).alias("records"),
            F.count_if(F.col("schema") == WAREHOUSE).alias("warehouse_steps"),
            total(F.when(is_finite(DURATION_COLUMN), F.col(DURATION_COLUMN))).alias(
                "total_min"
            ),
            F.count_if("shrank").alias("shrunk_tables"),
            ((feed_count > 0) & (F.count_if("expected") == len(model.warehouse))).alias(
                "complete"
            ),
        )
    )


def run_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every run, and flag those that stopped early or shrank a warehouse table."""
    return summarize_runs(
        *read_tables(spark, data_dir, (LAKE_AUDIT, WAREHOUSE_AUDIT)).values()
    )


def estimate_quantiles(
    audit_df: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of record count and duration for successful loads."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        audit_df.filter(F.col(RECORD_COUNT_COLUMN) > 0)
        .unpivot(
            "table_name", [RECORD_COUNT_COLUMN, DURATION_COLUMN], "metric", "value"
        )
        .filter(is_finite("value"))
        .groupBy("table_name", "metric")
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .select(
            "table_name", "metric", F.inline(F.arrays_zip("percentile", "estimate"))
        )
    )


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of feed sizes and load times per lake table."""
    return estimate_quantiles(read_table(spark, data_dir, LAKE_AUDIT))
