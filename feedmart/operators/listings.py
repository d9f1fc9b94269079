"""Host listings by feed and run, the basis of all archive reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.columns import evaluate_once
from feedmart.functions.lines import extract_host
from feedmart.functions.measures import micros_to_datetime
from feedmart.operators.records import filter_successful_downloads, is_http_ok
from feedmart.operators.skew import measured, skew_join


def listings(lines_df: DataFrame, *keep_columns: Column | str) -> DataFrame:
    """Return ``keep_columns`` and ``host`` for each successfully downloaded line with a host."""
    host = evaluate_once(extract_host(F.col("source"), F.col("line"))).alias("host")
    return (
        filter_successful_downloads(lines_df, "line")
        .select(*keep_columns, host)
        .filter(F.col("host") != "")
    )


def get_source_host_pairs(lines_df: DataFrame) -> DataFrame:
    """Return the distinct ``(source, host)`` pairs across all runs."""
    return listings(lines_df, "source").distinct()


def snapshots(lines_df: DataFrame) -> DataFrame:
    """Return one row per successful download ``(source, run_ts)``, including those with no hosts.

    ``snapshot_no`` numbers them per source, starting at 1. ``previous_run`` and ``next_run`` refer
    to the adjacent snapshots, skipping failed and missing downloads.
    """
    source_window = Window.partitionBy("source").orderBy("run_ts")
    return (
        lines_df.filter(is_http_ok())
        .select("source", "run_ts")
        .distinct()
        .select(
            "*",
            F.row_number().over(source_window).alias("snapshot_no"),
            F.lag("run_ts").over(source_window).alias("previous_run"),
            F.lead("run_ts").over(source_window).alias("next_run"),
        )
    )


def get_latest_snapshots(lines_df: DataFrame) -> DataFrame:
    """Return the lines of each source's latest successful download."""
    successful_df = lines_df.filter(is_http_ok())
    latest_runs_df = measured(
        successful_df.groupBy("source").agg(F.max("run_ts").alias("run_ts"))
    )
    return skew_join(successful_df, latest_runs_df, ["source", "run_ts"], "left_semi")


def collect_run_timestamps(df: DataFrame, column: str = "run_ts") -> list[datetime]:
    """Collect the sorted, distinct run timestamps. The result grows with runs, not feed volume."""
    run_rows = df.select(F.unix_micros(column)).distinct().collect()
    return sorted(micros_to_datetime(micros) for (micros,) in run_rows)
