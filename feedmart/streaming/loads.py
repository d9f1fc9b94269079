"""Streaming alternatives to the daily lake and warehouse batch loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.model import (
    BLOCKLISTS,
    FEED_LINES,
    FEED_MANIFEST,
    REJECTED_RECORDS,
    ETL_TIMESTAMP_COLUMN,
    Model,
    Target,
)
from feedmart.operators.frames import Tables, cached, union_with_label
from feedmart.operators.incremental import (
    aggregate_max_by_key,
    filter_since_watermark,
    upsert_latest,
)
from feedmart.operators.records import (
    accepted,
    parse_archive_records,
    deduplicate_manifest,
)
from feedmart.operators.shares import hint_shuffle_hash
from feedmart.operators.skew import get_microbatch_hot_keys
from feedmart.operators.star import derive_target_rows, select_lake_values
from feedmart.plans.lake import describe_rejects, lake_rows
from feedmart.plans.warehouse import read_warehouse_rows
from feedmart.scratch import resolve_output_folder
from feedmart.sources.changes import announce
from feedmart.sources.dataset import open_store, read_table, stream_table
from feedmart.sources.store import Store
from feedmart.streaming.tables import LiveTables, StreamJob, merge_greatest


def build_lake_upsert_job(
    store: Store, manifest: DataFrame, lines: DataFrame, model: Model = BLOCKLISTS
) -> StreamJob:
    """Build a job that upserts records from streamed feed lines with their latest run timestamp."""
    merge_funcs = {
        REJECTED_RECORDS: lambda stored, rejects, _: stored.unionByName(
            rejects
        ).distinct()
    }
    tables = LiveTables(
        store, "lake", merge_funcs | dict.fromkeys(model.lakes, upsert_latest)
    )
    feeds = hint_shuffle_hash(
        deduplicate_manifest(manifest, model).select("table_name", "source")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Deduplicate accepted records across feeds and runs; rejected records keep their lineage.
        too_long = F.col("too_long")
        lineage_columns = (
            F.when(too_long, F.col("source")).alias("source"),
            F.when(too_long, F.col("run_ts")).alias("rejected_in"),
        )
        deduplicated_df = (
            parse_archive_records(
                batch_df, feeds, model, hot=get_microbatch_hot_keys(batch_df)
            )
            .groupBy("table_name", *model.value_columns, too_long, *lineage_columns)
            .agg(F.max("run_ts").alias(ETL_TIMESTAMP_COLUMN))
        )
        with cached(deduplicated_df) as records:
            changes = {
                lake: accepted(records, lake).select(lake.columns)
                for lake in model.lakes
            }
            changes[REJECTED_RECORDS] = describe_rejects(
                records.filter(too_long), model.lakes
            )
            tables.apply(changes)
            for lake in model.lakes:
                announce(store, lake, changes[lake])

    return StreamJob(
        tables, lines.select("source", "run_ts", "status", "line"), process_batch
    )


def stream_lake_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream all available feed lines into the stored lake tables and return the tables' rows."""
    store = open_store(spark, data_dir, BLOCKLISTS.lakes, location)
    manifest = read_table(spark, data_dir, FEED_MANIFEST)
    build_lake_upsert_job(
        store, manifest, stream_table(spark, data_dir, FEED_LINES)
    ).catch_up()
    return lake_rows(store)


def build_warehouse_load_job(
    store: Store, lakes: Tables, model: Model = BLOCKLISTS
) -> StreamJob:
    """Build a job that upserts lake streams into mappings, then facts, with the latest timestamps.

    Progress is tracked by the checkpoint rather than a watermark, so late rows are never skipped.
    """
    tables = LiveTables(
        store, "warehouse", dict.fromkeys(model.warehouse, merge_greatest)
    )

    def derive_changes(target: Target, lake_batches: Tables) -> DataFrame:
        values = select_lake_values(target, lake_batches)
        if target.is_repetitive:
            values = aggregate_max_by_key(values, target.columns)
        return derive_target_rows(target, values)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            lake_batches = {
                lake: batch_df.filter(F.col("table_name") == lake.name)
                for lake in model.lakes
            }
            tables.apply(
                {
                    target.table: derive_changes(target, lake_batches)
                    for target in model.targets
                }
            )

    stream_df = union_with_label(
        {lake.name: filter_since_watermark(lakes[lake], None) for lake in model.lakes}
    )
    return StreamJob(tables, stream_df, process_batch)


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream both lake tables into mappings and facts, and return their rows once caught up."""
    store = Store(spark, resolve_output_folder(spark, location))
    lakes = {lake: stream_table(spark, data_dir, lake) for lake in BLOCKLISTS.lakes}
    build_warehouse_load_job(store, lakes).catch_up()
    return read_warehouse_rows(store)
