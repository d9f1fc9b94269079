"""Backfill, purge and retention jobs that complement the upsert-only daily load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.keys import fact_columns, null_to_blank
from feedmart.functions.lines import ALLOW_PREFIX, ADBLOCK_RULE_PATTERN, is_adblock
from feedmart.functions.measures import MICROS_PER_HOUR, micros_between
from feedmart.model import (
    ADS,
    BLOCKLISTS,
    FEED_LINES,
    ETL_TIMESTAMP_COLUMN,
    Model,
    RecordType,
    Table,
    Target,
)
from feedmart.operators.frames import Tables, union_all, union_with_label
from feedmart.operators.incremental import (
    delete_matching,
    get_high_watermark,
    high_watermark_subquery,
    with_etl_timestamp,
)
from feedmart.operators.records import filter_successful_downloads
from feedmart.operators.skew import skew_join
from feedmart.operators.star import (
    derive_target_rows,
    select_lake_values,
    union_warehouse_tables,
)
from feedmart.plans.warehouse import check_no_undeclared_tables
from feedmart.scratch import materialize
from feedmart.session import JobPool
from feedmart.sources.dataset import flat_name, open_store, read_table
from feedmart.sources.store import StagedWrite, Store

RETENTION_HOURS = 30 * 24


def find_late_rows(target: Target, tables: Tables) -> DataFrame:
    """Return missing target rows that incremental loads skip, timestamped with the watermark.

    Their lake rows all have a null timestamp or one older than the target's watermark. A target
    without a watermark has no late rows, because its initial load reads everything.
    """
    target_df = tables[target.table]
    watermark = get_high_watermark(target_df)
    if watermark is None:
        return target_df.limit(0)
    source_df = derive_target_rows(target, select_lake_values(target, tables))
    latest = source_df.groupBy(*source_df.drop(ETL_TIMESTAMP_COLUMN).columns).agg(
        F.max(ETL_TIMESTAMP_COLUMN).alias(ETL_TIMESTAMP_COLUMN)
    )
    skipped_rows = latest.filter(
        F.col(ETL_TIMESTAMP_COLUMN).isNull()
        | (F.col(ETL_TIMESTAMP_COLUMN) < F.lit(watermark))
    )
    return with_etl_timestamp(
        skipped_rows.join(target_df, list(target.table.key), "left_anti"), watermark
    )


def add_late_rows(store: Store, model: Model = BLOCKLISTS) -> dict[Table, DataFrame]:
    """Append late rows to each warehouse table, mappings first, and return them by table."""
    tables = store.read_all(model.data_tables)
    with JobPool(store.spark) as pool:
        late_dfs = pool.map(
            lambda target: materialize(find_late_rows(target, tables)), model.targets
        )
        late_rows_by_table = dict(zip(model.warehouse, late_dfs, strict=True))
    store.append(late_rows_by_table)
    return late_rows_by_table


def backfill_late_rows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill the warehouse with lake rows that arrived late or lack a timestamp, and return them.

    Watermarks do not advance, so the next load skips nothing. The backfill is idempotent.
    """
    store = open_store(spark, data_dir, BLOCKLISTS.data_tables, location)
    return union_warehouse_tables(add_late_rows(store))


def find_allowed_hosts(lines: DataFrame) -> DataFrame:
    """Return the distinct hosts, as ``url``, that an adblock feed allowlisted in any run."""
    line = F.col("line")
    return (
        filter_successful_downloads(lines, "line")
        .filter(is_adblock(F.col("source")) & line.startswith(ALLOW_PREFIX))
        .select(
            F.regexp_extract(line, f"^{ALLOW_PREFIX}{ADBLOCK_RULE_PATTERN}", 1).alias(
                "url"
            )
        )
        .filter(F.col("url") != "")
        .distinct()
    )


def purge_hosts(store: Store, hosts: DataFrame) -> None:
    """Delete the given ``url`` values from the ads lake and fact tables, regardless of IP."""
    hosts = materialize(hosts.select("url", *fact_columns("url")))
    lake_table, fact_table = ADS.lake, ADS.fact.table
    store.replace(
        {
            lake_table: delete_matching(store.read(lake_table), hosts, ["url"]),
            fact_table: delete_matching(
                store.read(fact_table), hosts, ["hash_key_url"]
            ),
        }
    )


def purge_allowed_hosts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Delete hosts that feeds explicitly allowlist, which the regular load treats as blocked.

    Returns the remaining rows of the ads lake and fact tables.
    """
    tables = (ADS.lake, ADS.fact.table)
    store = open_store(spark, data_dir, tables, location)
    purge_hosts(store, find_allowed_hosts(read_table(spark, data_dir, FEED_LINES)))
    remaining = {
        t.schema: store.read(t).toDF("ip_or_key", "url_or_key", ETL_TIMESTAMP_COLUMN)
        for t in tables
    }
    return union_with_label(remaining, "layer")


def find_expired_entries(
    df: DataFrame, lake_table: Table, retention_hours: int
) -> DataFrame:
    """Return the entries last seen more than ``retention_hours`` before the table's latest load.

    Null key values are treated as ``''``.
    """
    entries = (
        df.fillna("", lake_table.key)
        .groupBy(*lake_table.key)
        .agg(F.max(ETL_TIMESTAMP_COLUMN).alias("last_seen"))
    )
    age_micros = micros_between("last_seen", high_watermark_subquery(df))
    return entries.filter(age_micros > retention_hours * MICROS_PER_HOUR).drop(
        "last_seen"
    )


def purge_expired_entries(
    store: Store, retention_hours: int = RETENTION_HOURS, model: Model = BLOCKLISTS
) -> None:
    """Delete expired lake and fact rows, along with the mapping rows that only they referenced.

    Facts are published before mappings to preserve referential integrity. The lake is published
    last, so a retry after a partial failure finds the same expired entries.
    """
    check_no_undeclared_tables(store, model)
    tables = store.read_all(model.data_tables)

    def find_expired(record_type: RecordType) -> DataFrame:
        entries = find_expired_entries(
            tables[record_type.lake], record_type.lake, retention_hours
        )
        return materialize(entries.select("*", *fact_columns(*record_type.lake.key)))

    def stage_lake(record_type: RecordType) -> StagedWrite:
        join_key = F.array(*map(null_to_blank, record_type.lake.key)).alias("entry")
        lake_df = tables[record_type.lake].select("*", join_key)
        expired_keys = expired[record_type].select(join_key)
        return store.stage(
            record_type.lake,
            delete_matching(lake_df, expired_keys, ["entry"]).drop("entry"),
        )

    def stage_fact(record_type: RecordType) -> tuple[StagedWrite, DataFrame]:
        fact_table = record_type.fact.table
        key_columns = list(record_type.fact.table.key)
        deleted_df = materialize(
            tables[fact_table].join(expired[record_type], key_columns, "left_semi")
        )
        return (
            store.stage(
                fact_table,
                tables[fact_table].join(deleted_df, key_columns, "left_anti"),
            ),
            deleted_df,
        )

    def stage_mapping(mapping: Target) -> StagedWrite:
        candidate_keys = _get_referenced_keys(
            mapping.table, model.facts, deleted_dfs
        ).distinct()
        referenced_keys = _get_referenced_keys(
            mapping.table, model.facts, [staged.rows for staged in staged_facts]
        )
        retained_keys = skew_join(
            referenced_keys, candidate_keys, ["hash_key"], "left_semi"
        )
        unused_keys = delete_matching(candidate_keys, retained_keys, ["hash_key"])
        return store.stage(
            mapping.table, tables[mapping.table].join(unused_keys, "hash_key", "anti")
        )

    with JobPool(store.spark) as pool:
        record_types = model.record_types
        expired = dict(
            zip(record_types, pool.map(find_expired, record_types), strict=True)
        )
        staged_lakes = pool.map(stage_lake, record_types)
        staged_facts, deleted_dfs = zip(
            *pool.map(stage_fact, record_types), strict=True
        )
        staged_writes = [
            *staged_facts,
            *pool.map(stage_mapping, model.mappings),
            *staged_lakes,
        ]
    for staged in staged_writes:
        store.publish(staged)


def _get_referenced_keys(
    mapping: Table, facts: Sequence[Target], fact_dfs: Sequence[DataFrame]
) -> DataFrame:
    return union_all(
        df.select(F.col(column).alias("hash_key"))
        for fact, df in zip(facts, fact_dfs, strict=True)
        for column, table in fact.foreign_keys
        if table == mapping
    )


def expire_delisted_entries(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    retention_hours: int = RETENTION_HOURS,
    model: Model = BLOCKLISTS,
) -> DataFrame:
    """Apply a retention period to the lake and warehouse, which otherwise keep hosts indefinitely.

    Returns each table's row count before and after.
    """
    store = open_store(spark, data_dir, model.data_tables, location)
    tables_before = store.read_all(model.data_tables)
    purge_expired_entries(store, retention_hours, model)
    return union_with_label(
        {
            flat_name(table): _compare_row_counts(df, store.read(table))
            for table, df in tables_before.items()
        }
    )


def _compare_row_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    rows_before = F.count_if(F.col("moment") == "before")
    rows_after = F.count_if(F.col("moment") == "after")
    return union_with_label({"before": before_df, "after": after_df}, "moment").agg(
        rows_before.alias("rows_before"),
        (rows_before - rows_after).alias("rows_removed"),
        rows_after.alias("rows_after"),
    )
