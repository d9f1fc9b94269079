"""Table constraint checks and reconciliation between the lake and the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.columns import total
from feedmart.model import BLOCKLISTS, FEED_LINES, FEED_MANIFEST, Model, Table, Target
from feedmart.operators.constraints import (
    is_too_long,
    find_key_violations,
    orphan_keys,
    value_length,
)
from feedmart.operators.frames import Tables, union_with_label
from feedmart.operators.incremental import (
    get_high_watermark,
    is_pending,
    high_watermark_subquery,
    filter_since_watermark,
)
from feedmart.operators.records import (
    filter_successful_downloads,
    get_record_fields,
    deduplicate_manifest,
    tokenize,
)
from feedmart.operators.skew import measured, skew_join
from feedmart.operators.star import compare_keys, derive_target_rows, select_lake_values
from feedmart.session import JobPool
from feedmart.sources.dataset import read_table, read_tables


def find_long_values(
    manifest: DataFrame, lines: DataFrame, model: Model = BLOCKLISTS
) -> DataFrame:
    """Return each feed's distinct over-length values, with their line count and first run.

    Every line is checked against every table's limits first, so only the few violations are
    joined to the manifest.
    """

    def check_length(lake: Table, field: str) -> Column:
        value = get_record_fields(lake)[field]
        violation = F.struct(F.lit(lake.name), F.lit(field), value)
        return F.when(is_too_long(value, F.lit(lake.limits[field])), violation)

    violations = [
        check_length(lake, field) for lake in model.lakes for field in lake.limits
    ]
    join_keys = ["table_name", "source"]
    long_values = measured(
        tokenize(filter_successful_downloads(lines, "line"))
        .filter(F.coalesce(*violations).isNotNull())
        .select(
            "*", F.inline(F.array(*violations)).alias("table_name", "field", "value")
        )
        .filter(F.col("value").isNotNull())
        .groupBy(*join_keys, "field", "value")
        .agg(
            value_length("value").alias("value_length"),
            F.count_distinct("run_ts", "line_no").alias("line_count"),
            F.min("run_ts").alias("first_run"),
        )
    )
    return skew_join(
        long_values, deduplicate_manifest(manifest, model), join_keys, "left_semi"
    )


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived values that exceed their column's length limit and would fail a strict load."""
    return find_long_values(
        *read_tables(spark, data_dir, (FEED_MANIFEST, FEED_LINES)).values()
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys in the lake tables that are duplicated or contain a null."""
    return union_with_label(
        {
            lake.name: find_key_violations(read_table(spark, data_dir, lake), lake.key)
            for lake in BLOCKLISTS.lakes
        }
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the fact tables that have no match in their mapping table."""
    return orphan_keys(
        read_tables(spark, data_dir, BLOCKLISTS.warehouse), BLOCKLISTS.facts
    )


def measure_lag(target: Target, tables: Tables) -> DataFrame:
    """Return one row with the target's watermark, row count, and pending row and key counts."""
    target_df = tables[target.table]
    watermark = get_high_watermark(target_df)
    pending_df = derive_target_rows(
        target, filter_since_watermark(select_lake_values(target, tables), watermark)
    )
    in_delta = F.col("lake_rows") > 0
    return compare_keys(target, pending_df, target_df).agg(
        F.lit(watermark).cast("timestamp").alias("watermark"),
        total("stored_rows").alias("stored_rows"),
        total("lake_rows").alias("delta_rows"),
        F.count_if(in_delta).alias("delta_keys"),
        F.count_if(in_delta & (F.col("stored_rows") == 0)).alias("new_keys"),
    )


def pending_warehouse_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how far each warehouse table lags behind the lake."""
    tables = read_tables(spark, data_dir, BLOCKLISTS.data_tables)
    with JobPool(spark) as pool:
        futures = {
            t.table.name: pool.submit(measure_lag, t, tables)
            for t in BLOCKLISTS.targets
        }
    return union_with_label({name: future.result() for name, future in futures.items()})


def reconcile(target: Target, tables: Tables) -> DataFrame:
    """Return keys present only in the lake or only in the target, classified by ``finding``.

    A lake-only key is ``pending`` if the next incremental load will pick it up and ``missed`` if
    no load will. A key missing from the lake is ``warehouse_only``.
    """
    target_df = tables[target.table]
    finding = (
        F.when(F.col("lake_rows") == 0, "warehouse_only")
        .when(is_pending(F.col("last_stamp"), F.col("watermark")), "pending")
        .otherwise("missed")
    )
    return (
        compare_keys(
            target,
            derive_target_rows(target, select_lake_values(target, tables)),
            target_df,
        )
        .filter((F.col("lake_rows") == 0) | (F.col("stored_rows") == 0))
        .withColumn("watermark", high_watermark_subquery(target_df))
        .select(*target.table.key, "last_stamp", finding.alias("finding"))
    )


def reconcile_lake_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake with the fact tables, distinguishing load lag from skipped rows."""
    facts = BLOCKLISTS.facts
    tables = read_tables(
        spark, data_dir, (*BLOCKLISTS.lakes, *(fact.table for fact in facts))
    )
    return union_with_label(
        {fact.table.name: reconcile(fact, tables) for fact in facts}
    ).fillna("")
