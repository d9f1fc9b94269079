"""The audit trail: a row per run and feed for the lake, and per run and table for the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmart.functions.columns import select_by_key
from feedmart.functions.measures import elapsed_minutes
from feedmart.model import (
    BIGINT,
    BLOCKLISTS,
    FEED_LINES,
    FEED_MANIFEST,
    LAKE,
    LAKE_AUDIT,
    LAKE_STAGE,
    ETL_TIMESTAMP_COLUMN,
    TEXT,
    TIMESTAMP,
    WAREHOUSE,
    WAREHOUSE_AUDIT,
    WAREHOUSE_STAGE,
    Model,
    Table,
)
from feedmart.operators.counting import running_totals
from feedmart.operators.frames import create_local_df
from feedmart.operators.incremental import with_etl_timestamp, upsert
from feedmart.operators.ledger import RecordChangeSet, compute_archive_changes
from feedmart.operators.listings import collect_run_timestamps
from feedmart.operators.records import parse_archive_records, deduplicate_manifest
from feedmart.scratch import materialize
from feedmart.sources.dataset import open_store, read_tables
from feedmart.sources.store import Store

TIMING_COLUMNS = ("execution_time_min", "load_timestamp")


class LoadStep(NamedTuple):
    """The completed load of one table."""

    table_name: str
    started_at: datetime
    load_timestamp: datetime
    table_size: int | None = None


STEP_SCHEMA = (
    StructType()
    .add("table_name", TEXT)
    .add("started_at", TIMESTAMP)
    .add("load_timestamp", TIMESTAMP)
    .add("table_size", BIGINT)
)


def record(
    store: Store, table: Table, df: DataFrame, run_timestamps: Sequence[datetime]
) -> None:
    """Upsert the distinct rows of the given runs into a table keyed by run, such as an audit table.

    Rows for new runs are appended, so a run's cost does not grow with the history. A rerun
    replaces its own rows by key.
    """
    stored = store.read(table)
    df = df.select(table.columns)
    is_in_runs = F.col(ETL_TIMESTAMP_COLUMN).isNotNull() & F.col(
        ETL_TIMESTAMP_COLUMN
    ).isin(*run_timestamps)
    if not stored.filter(is_in_runs).count():
        store.append({table: df})
    else:
        merged = upsert(stored.filter(is_in_runs), df, table.key)
        store.replace({table: stored.filter(~is_in_runs).unionByName(merged)})


def record_warehouse_steps(
    store: Store, steps: Sequence[LoadStep], run_ts: datetime
) -> None:
    """Record the row count and load time of each warehouse table that a run loaded."""
    audit_rows = _build_step_timings(store.spark, steps).withColumnRenamed(
        "table_size", "res_row_count"
    )
    audit_rows = _with_stage_columns(
        with_etl_timestamp(audit_rows, run_ts), WAREHOUSE_STAGE, WAREHOUSE
    )
    record(store, WAREHOUSE_AUDIT, audit_rows, [run_ts])


def record_lake_steps(
    store: Store,
    steps: Sequence[LoadStep],
    feeds: DataFrame,
    change_set: RecordChangeSet,
    run_ts: datetime,
) -> None:
    """Record an audit row per feed for the lake tables that a run loaded.

    A table's feeds load together, so its load time is prorated by record count. Rounding the
    running total instead of each share ensures the per-feed minutes sum to the table's total.
    """
    feed_counts = _compute_feed_counts(
        feeds, with_etl_timestamp(change_set.movements(), run_ts), [run_ts]
    )
    table_timings = F.broadcast(_build_step_timings(store.spark, steps))
    table_totals = {
        name: F.lit(max(count, 1)) for name, count in change_set.accepted.items()
    }

    def prorate_minutes(record_count: Column) -> Column:
        fraction = record_count / select_by_key(F.col("table_name"), table_totals)
        return F.round(F.col("execution_time_min") * fraction, 2)

    cumulative_records = F.col("records_so_far")
    feed_records = F.col("inserting_row_count")
    minutes = F.round(
        prorate_minutes(cumulative_records)
        - prorate_minutes(cumulative_records - feed_records),
        2,
    )
    audit_rows = feed_counts.join(table_timings, "table_name").withColumn(
        "execution_time_min", minutes
    )
    record(store, LAKE_AUDIT, audit_rows, [run_ts])


def filter_lake_steps(audit: DataFrame) -> DataFrame:
    """Return the audit rows written by lake loads."""
    return audit.filter((F.col("stage") == LAKE_STAGE) & (F.col("schema") == LAKE))


def warehouse_steps(audit: DataFrame) -> DataFrame:
    """Return the audit rows written by warehouse loads."""
    return audit.filter(
        (F.col("stage") == WAREHOUSE_STAGE) & (F.col("schema") == WAREHOUSE)
    )


def backfill_audit(
    store: Store, manifest: DataFrame, lines: DataFrame, model: Model = BLOCKLISTS
) -> None:
    """Backfill audit rows for the archived runs without loading them.

    The timing columns are null, since no load was timed.
    """
    run_timestamps = collect_run_timestamps(lines)
    if not run_timestamps:
        return
    feeds = deduplicate_manifest(manifest, model)
    changes = compute_archive_changes(
        parse_archive_records(lines, feeds, model), store.read_all(model.lakes)
    )
    feed_counts = materialize(_compute_feed_counts(feeds, changes, run_timestamps))
    null_timings = {
        name: F.lit(None).cast(LAKE_AUDIT.struct[name].dataType)
        for name in TIMING_COLUMNS
    }
    record(store, LAKE_AUDIT, feed_counts.withColumns(null_timings), run_timestamps)


def backfill_lake_audit(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill audit rows for the archived runs, replacing rows left by failed attempts.

    Returns the full merged audit table without its timing columns.
    """
    store = open_store(spark, data_dir, (*BLOCKLISTS.lakes, LAKE_AUDIT), location)
    backfill_audit(
        store, *read_tables(spark, data_dir, (FEED_MANIFEST, FEED_LINES)).values()
    )
    return store.read(LAKE_AUDIT).drop(*TIMING_COLUMNS)


def _build_step_timings(spark: SparkSession, steps: Sequence[LoadStep]) -> DataFrame:
    minutes = elapsed_minutes("started_at", "load_timestamp")
    return create_local_df(spark, steps, STEP_SCHEMA).withColumn(
        "execution_time_min", minutes
    )


def _with_stage_columns(df: DataFrame, stage: str, schema: str) -> DataFrame:
    return df.withColumns({"stage": F.lit(stage), "schema": F.lit(schema)})


def _compute_feed_counts(
    feeds: DataFrame, changes: DataFrame, run_timestamps: Sequence[datetime]
) -> DataFrame:
    """Compute each feed's inserted row count and the table size at its last position, per run.

    Both counts are 0 for a feed without records.
    """
    position_key = ["table_name", ETL_TIMESTAMP_COLUMN, "position"]
    position_counts = changes.groupBy(position_key).agg(
        F.sum("growth").alias("growth"), F.sum("accepted").alias("inserting_row_count")
    )
    record_count = F.col("inserting_row_count")
    totals = {"res_row_count": F.col("growth"), "records_so_far": record_count}
    cumulative_counts = running_totals(
        position_counts, totals, ["table_name"], [ETL_TIMESTAMP_COLUMN, "position"]
    )
    table_sizes = cumulative_counts.filter(record_count > 0)
    feed_runs = feeds.select(
        "table_name",
        "source",
        F.col("last_pos").alias("position"),
        F.explode(F.lit(list(run_timestamps))).alias(ETL_TIMESTAMP_COLUMN),
    )
    return _with_stage_columns(
        feed_runs.join(table_sizes, position_key, "left").fillna(0), LAKE_STAGE, LAKE
    )
