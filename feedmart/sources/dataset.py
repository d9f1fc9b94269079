"""Readers for data folders, the input of every job that takes ``(spark, data_dir)``.

A data folder is either the root of a store, or a flat copy of one with a Parquet file or folder
``<name>.parquet`` for each table. Jobs treat it as read-only and write to their ``location``.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from feedmart.files import FileSystem
from feedmart.model import (
    ADS,
    BLOCKLISTS,
    IP_MAPPING,
    LAKE,
    LAKE_AUDIT,
    MALWARE,
    ETL_TIMESTAMP_COLUMN,
    URL_MAPPING,
    WAREHOUSE_AUDIT,
    Table,
)
from feedmart.operators.constraints import ConstraintError
from feedmart.operators.frames import union_all, union_with_label
from feedmart.operators.incremental import get_high_watermark
from feedmart.scratch import resolve_output_folder
from feedmart.session import JobPool
from feedmart.sources.changes import follow
from feedmart.sources.store import Store

# Dry runs use a fixed timestamp so that results for the same folder are comparable.
DRY_RUN_TS = datetime(2024, 3, 8, 2, tzinfo=UTC)

# Lake and warehouse share table names, so a flat folder uses these instead.
FLAT_NAMES = {
    ADS.lake: "lake_ads",
    MALWARE.lake: "lake_malware",
    LAKE_AUDIT: "lake_audit",
    IP_MAPPING.table: "dwh_ip_mapping",
    URL_MAPPING.table: "dwh_url_mapping",
    ADS.fact.table: "dwh_ads",
    MALWARE.fact.table: "dwh_malware",
    WAREHOUSE_AUDIT: "dwh_audit",
}


def flat_name(table: Table) -> str:
    """Return the table's name in a flat data folder."""
    return FLAT_NAMES.get(table, table.name)


def flat_path(data_dir: str, table: Table) -> str:
    """Return the table's path in a flat data folder."""
    return f"{data_dir}/{flat_name(table)}.parquet"


def table_paths(spark: SparkSession, data_dir: str, table: Table) -> tuple[str, ...]:
    """Return the paths of the table's Parquet files or folders in a data folder."""
    path = flat_path(data_dir, table)
    if FileSystem(spark, path).exists(path):
        return (path,)
    version = Store(spark, str(data_dir)).folder(table).current()
    if version is None:
        raise FileNotFoundError(
            f"{path} does not exist, and no {table.full_name} is published"
        )
    return version.paths


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.struct).parquet(*table_paths(spark, data_dir, table))


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> dict[Table, DataFrame]:
    """Read multiple tables into DataFrames, keyed by table."""
    return {table: read_table(spark, data_dir, table) for table in tables}


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both lake tables: ``table_name``, ``ip`` (null for malware), ``url``, ETL timestamp."""
    lake_dfs = read_tables(spark, data_dir, BLOCKLISTS.lakes)
    return union_with_label({table.name: df for table, df in lake_dfs.items()})


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Stream the files added to a flat folder's table, or the changes to a store's lake table."""
    path = flat_path(data_dir, table)
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        store = Store(spark, str(data_dir))
        if table.schema != LAKE or not store.has(table):
            raise FileNotFoundError(
                f"{path} does not exist, and no such lake table is published"
            )
        path = follow(store, table)
    if not fs.is_folder(path):
        # A file stream needs a folder or a glob, so use a glob that matches only this file.
        folder, _, file_name = path.rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    reader = spark.readStream.schema(table.struct).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(path)


def open_store(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[Table],
    location: str | None = None,
    catalog_prefix: str | None = None,
) -> Store:
    """Open the store at ``location``, initializing any missing ``tables`` from the data folder.

    If no location is given, a new store is created in the cluster's shared folder.
    """
    store = Store(spark, resolve_output_folder(spark, location), catalog_prefix)

    def initialize_if_missing(table: Table) -> None:
        if not store.has(table):
            store.adopt(table, *table_paths(spark, data_dir, table))

    with JobPool(spark) as pool:
        list(pool.map(initialize_if_missing, tables))
    return store


def resolve_run_timestamp(run_ts: datetime | None, location: str | None) -> datetime:
    """Return ``run_ts``, defaulting to now, or to ``DRY_RUN_TS`` for a dry run (no location)."""
    return run_ts or (datetime.now(UTC) if location else DRY_RUN_TS)


def check_not_backdated(
    store: Store, run_ts: datetime, tables: Iterable[Table]
) -> None:
    """Raise ``ConstraintError`` if any table has an ETL timestamp later than ``run_ts``.

    The latest timestamp identifies the active entries. Hosts loaded with an older timestamp would
    be treated as delisted and omitted from exports.
    """
    timestamp_dfs = [
        store.read(table).select(ETL_TIMESTAMP_COLUMN)
        for table in tables
        if store.has(table)
    ]
    watermark = get_high_watermark(union_all(timestamp_dfs)) if timestamp_dfs else None
    if watermark and watermark > run_ts:
        raise ConstraintError(
            f"{store.root} holds a run of {watermark}, which is later than {run_ts}"
        )


def open_store_for_run(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[Table],
    location: str | None,
    run_ts: datetime | None,
) -> tuple[Store, datetime]:
    """Open the store and resolve the run timestamp. Only dry runs may be backdated."""
    store = open_store(spark, data_dir, tables, location)
    run_ts = resolve_run_timestamp(run_ts, location)
    if location:
        check_not_backdated(store, run_ts, BLOCKLISTS.data_tables)
    return store, run_ts
