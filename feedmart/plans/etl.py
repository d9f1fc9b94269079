"""End-to-end ETL: load downloaded feeds into the lake and the warehouse, with audit records."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.keys import fact_columns
from feedmart.model import (
    BLOCKLISTS,
    FEED_LINES,
    FEED_MANIFEST,
    FEED_RESPONSES,
    ETL_TIMESTAMP_COLUMN,
    URL,
    URL_MAPPING,
    WAREHOUSE_AUDIT,
    Model,
    RecordType,
    Table,
    Target,
)
from feedmart.operators.constraints import ConstraintError
from feedmart.operators.frames import Tables, union_with_label
from feedmart.operators.listings import collect_run_timestamps
from feedmart.operators.records import (
    parse_archive_records,
    is_declared_table,
    deduplicate_manifest,
)
from feedmart.operators.shares import hint_shuffle_hash, rebalance_partitions
from feedmart.operators.star import (
    join_mappings,
    pack_hash_keys,
    denormalize_facts,
    unpack_hash_keys,
)
from feedmart.plans import lake, warehouse
from feedmart.plans.warehouse import OrphanPolicy
from feedmart.scratch import (
    HIGH_COMPRESSION_CODEC,
    MAX_OPEN_FILES,
    materialize,
    resolve_output_folder,
)
from feedmart.session import JobPool
from feedmart.sources.dataset import (
    open_store_for_run,
    read_table,
    check_not_backdated,
    table_paths,
)
from feedmart.sources.store import Store

log = logging.getLogger(__name__)

PHISHING = RecordType("phishing", (URL,))


def run(
    store: Store,
    manifest: DataFrame,
    responses: DataFrame,
    run_ts: datetime,
    model: Model = BLOCKLISTS,
    targets: Sequence[Target] | None = None,
    strict_feeds: bool = False,
    orphans: OrphanPolicy = OrphanPolicy.REPORT,
    check_stamp: bool = True,
) -> None:
    """Create any missing tables, load the lake, then load the warehouse from the lake.

    ``targets`` selects and orders the warehouse tables; by default all are loaded. With
    ``strict_feeds``, an unknown table, an oversized value or an unresponsive server fails the run
    before the warehouse load. Rerunning with the same ``run_ts`` is idempotent and completes an
    interrupted run. A backdated ``run_ts`` is rejected unless ``check_stamp`` is false.
    """
    if check_stamp:
        check_not_backdated(store, run_ts, model.data_tables)
    log.info("run %s starts in %s", run_ts.isoformat(), store.root)
    store.create(model.tables)
    targets = model.targets if targets is None else targets
    load_warehouse = partial(warehouse.load_targets, store, run_ts, targets, orphans)
    if strict_feeds:
        if unmatched_feed := manifest.filter(~is_declared_table(model)).first():
            raise ConstraintError(
                f"{unmatched_feed.source} is listed under no known table"
            )
        check_results = lake.load_responses_strictly(
            store, manifest, responses, run_ts, model
        )
        if failures := {
            t.full_name: result
            for t, result in check_results.items()
            if not result.passed
        }:
            raise ConstraintError(f"some feeds are faulty: {failures}")
        load_warehouse()
    else:
        lake.load_responses(
            store, manifest, responses, run_ts, model, then=load_warehouse
        )
    log.info("run %s is complete", run_ts.isoformat())


def replay(
    store: Store, manifest: DataFrame, lines: DataFrame, model: Model = BLOCKLISTS
) -> None:
    """Load and publish archived runs chronologically, resuming from the first incomplete run.

    The archive is parsed once and partitioned by run. A run is complete when the audit table, which
    is written last, lists all of its warehouse tables. Foreign keys are checked after the last run.
    """
    store.create(model.tables)
    step_counts = store.read(WAREHOUSE_AUDIT).groupBy(ETL_TIMESTAMP_COLUMN).count()
    completed = set(
        collect_run_timestamps(
            step_counts.filter(F.col("count") >= len(model.targets)),
            ETL_TIMESTAMP_COLUMN,
        )
    )
    pending = [
        run_ts for run_ts in collect_run_timestamps(lines) if run_ts not in completed
    ]
    if not pending:
        return
    if completed and max(completed) > pending[0]:
        raise ValueError(
            f"{store.root} has runs after {pending[0]}; replay into a new store"
        )

    feeds = deduplicate_manifest(manifest, model)
    pending_lines = lines.filter(F.col("run_ts") >= F.lit(pending[0]))
    records = parse_archive_records(pending_lines, hint_shuffle_hash(feeds), model)
    # The load identifies feeds by position, so only rejected records need their source.
    source = F.when(F.col("too_long"), F.col("source"))
    records = records.withColumns({"run": F.unix_micros("run_ts"), "source": source})
    if len(pending) > MAX_OPEN_FILES:
        # Rebalance by run: a task writing this many partitions would have to sort its records.
        records = rebalance_partitions(records, "run")
    records_by_run = materialize(
        records.drop("run_ts", "status", "landed_at"),
        "run",
        codec=HIGH_COMPRESSION_CODEC,
    )

    def prepare_load(run_ts: datetime) -> lake.LakeLoad:
        run_records = records_by_run.filter(
            F.col("run") == F.unix_micros(F.lit(run_ts))
        )
        return lake.LakeLoad.prepare(store, feeds, run_records, model, archived=True)

    # Prepare the next run during the current warehouse load, but publish it only afterwards.
    with JobPool(store.spark) as pool:
        load_future = pool.submit(prepare_load, pending[0])
        for run_ts, next_run_ts in zip_longest(pending, pending[1:]):
            load_future.result().publish(model.lakes, run_ts)
            if next_run_ts:
                load_future = pool.submit(prepare_load, next_run_ts)
            orphan_policy = OrphanPolicy.IGNORE if next_run_ts else OrphanPolicy.REPORT
            warehouse.load_targets(store, run_ts, model.targets, orphan_policy)


def onboard_record_type(
    store: Store,
    record_type: RecordType,
    manifest: DataFrame,
    responses: DataFrame,
    run_ts: datetime,
    model: Model = BLOCKLISTS,
) -> None:
    """Load only the feeds of a new record type into an existing store that uses ``model``."""
    new_model = Model((record_type,))
    lake.load_responses(store, manifest, responses, run_ts, new_model)
    # Bring shared mappings up to date first, because this load advances their watermarks.
    for mapping in model.mappings:
        if mapping.table in new_model.warehouse and all(map(store.has, mapping.lakes)):
            warehouse.load_targets(store, run_ts, [mapping])
    full_load_targets = [
        replace(target, incremental=False) for target in new_model.targets
    ]
    warehouse.load_targets(store, run_ts, full_load_targets, OrphanPolicy.REFUSE)


def bootstrap_tables(store: Store, seed_data: Tables) -> None:
    """Create any missing tables and populate the empty ones from ``seed_data``."""
    populated = {
        table
        for table in seed_data
        if store.has(table) and not store.read(table).isEmpty()
    }
    for table in populated:
        log.info("%s keeps the rows that it has", table.full_name)
    store.create(seed_data)
    store.replace(
        {table: df for table, df in seed_data.items() if table not in populated}
    )


def count_rows_per_run(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by table name and ETL timestamp."""
    timestamps = union_with_label(
        {name: df.select(ETL_TIMESTAMP_COLUMN) for name, df in tables.items()}
    )
    return timestamps.groupBy("table_name", ETL_TIMESTAMP_COLUMN).agg(
        F.count("*").alias("row_count")
    )


def get_record_timestamps(store: Store, model: Model = BLOCKLISTS) -> DataFrame:
    """Return each lake record with its ETL timestamps in the lake, fact and mapping tables."""
    tables = {
        table: pack_hash_keys(store.read(table), table) for table in model.warehouse
    }

    def join_timestamps(record_type: RecordType) -> DataFrame:
        table = record_type.fact.table
        records = pack_hash_keys(
            store.read(record_type.lake).select(
                "*", *fact_columns(*record_type.lake.key)
            ),
            table,
        )
        facts = (
            join_mappings(record_type.fact, tables)
            .drop(*record_type.lake.key)
            .withColumnRenamed(ETL_TIMESTAMP_COLUMN, "fact_ts")
        )
        joined = records.withColumnRenamed(ETL_TIMESTAMP_COLUMN, "lake_ts").join(
            facts, list(table.key), "left"
        )
        return unpack_hash_keys(joined, table)

    return union_with_label(
        {
            record_type.name: join_timestamps(record_type)
            for record_type in model.record_types
        }
    )


def etl_run(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Run the pipeline on the existing tables and return row counts by table and ETL timestamp."""
    store, run_ts = open_store_for_run(
        spark, data_dir, BLOCKLISTS.tables, location, run_ts
    )
    run(
        store, *_read_manifest_and_responses(spark, data_dir), run_ts, check_stamp=False
    )
    return count_rows_per_run(
        {table.full_name: store.read(table) for table in BLOCKLISTS.tables}
    )


def etl_first_run(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Run the initial load from the downloaded feeds and return every entry with its hash keys."""
    store, run_ts = open_store_for_run(spark, data_dir, (), location, run_ts)
    run(
        store,
        *_read_manifest_and_responses(spark, data_dir),
        run_ts,
        orphans=OrphanPolicy.REFUSE,
        check_stamp=False,
    )
    return denormalize_facts(store.read_all(BLOCKLISTS.warehouse)).drop("resolved")


def replay_archived_runs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the lake and warehouse by replaying each archived run with its original timestamp.

    Watermarks are inclusive, so a warehouse row has the timestamp of the run after the last one
    that contained it. Returns each record with its timestamps in the lake, fact and both mappings.
    """
    store = Store(spark, resolve_output_folder(spark, location))
    manifest = read_table(spark, data_dir, FEED_MANIFEST)
    replay(store, manifest, read_table(spark, data_dir, FEED_LINES))
    timestamps = get_record_timestamps(store).fillna("", "ip")
    return timestamps.select(
        "table_name", "ip", "url", "lake_ts", "fact_ts", "url_ts", "ip_ts"
    )


def add_record_type(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Onboard phishing feeds, with their own lake and fact tables and the shared URL mapping.

    Returns the new fact table joined to its URLs; ``was_known`` flags previously mapped hosts.
    """
    store, run_ts = open_store_for_run(
        spark, data_dir, [URL_MAPPING.table], location, run_ts
    )
    existing_keys = store.read(URL_MAPPING.table).select(
        F.col("hash_key").alias("hash_key_url"), F.lit(True).alias("was_known")
    )
    onboard_record_type(
        store, PHISHING, *_read_manifest_and_responses(spark, data_dir), run_ts
    )

    urls = store.read(URL_MAPPING.table).select(
        F.col("hash_key").alias("hash_key_url"), "url"
    )
    return (
        store.read(PHISHING.fact.table)
        .join(urls, "hash_key_url")
        .join(existing_keys, "hash_key_url", "left")
        .select(
            "hash_key_url",
            "url",
            ETL_TIMESTAMP_COLUMN,
            F.col("was_known").isNotNull().alias("was_known"),
        )
    )


def create_tables(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Create both schemas and all eight tables in the catalog, and seed them with existing data.

    Only empty tables are seeded, so this is idempotent. The data must have exactly the declared
    columns. Returns the row and null counts of every column, read through the catalog. If
    ``catalog_prefix`` is omitted, a random prefix avoids collisions with existing schemas.
    """
    prefix = (
        f"feedmart_{uuid.uuid4().hex[:8]}_"
        if catalog_prefix is None
        else catalog_prefix
    )
    store = Store(spark, resolve_output_folder(spark, location), prefix)
    tables = BLOCKLISTS.tables
    bootstrap_tables(
        store, {t: spark.read.parquet(*table_paths(spark, data_dir, t)) for t in tables}
    )
    store.create(tables)
    return union_with_label(
        {
            t.full_name: _count_non_nulls(spark.table(store.catalog_name(t)), t)
            for t in tables
        }
    )


def _count_non_nulls(df: DataFrame, table: Table) -> DataFrame:
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.array(*map(F.count, table.columns)).alias("filled"),
    )
    return counts.select(
        "row_count", F.posexplode("filled").alias("index", "filled")
    ).select(
        (F.col("index") + 1).alias("position"),
        F.get(F.lit(table.columns), F.col("index")).alias("column_name"),
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
    )


def _read_manifest_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, FEED_MANIFEST), read_table(
        spark, data_dir, FEED_RESPONSES
    )
