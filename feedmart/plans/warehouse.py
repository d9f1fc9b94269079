"""Normalize the lake into hash-keyed mapping and fact tables, using a watermark per table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import Future, wait
from datetime import UTC, datetime
from enum import Enum

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.columns import any_of
from feedmart.model import (
    ADS,
    BLOCKLISTS,
    IP_MAPPING,
    MALWARE,
    ORPHAN_KEYS,
    ETL_TIMESTAMP_COLUMN,
    URL_MAPPING,
    WAREHOUSE,
    WAREHOUSE_AUDIT,
    Model,
    Target,
)
from feedmart.operators.constraints import ConstraintError, orphan_keys
from feedmart.operators.frames import Tables
from feedmart.operators.star import (
    get_unaffected_rows,
    merge_pending_delta,
    union_warehouse_tables,
)
from feedmart.plans import audit
from feedmart.session import JobPool
from feedmart.sources.dataset import (
    open_store_for_run,
    read_tables,
    resolve_run_timestamp,
)
from feedmart.sources.store import StagedWrite, Store

log = logging.getLogger(__name__)


class OrphanPolicy(Enum):
    """How a load handles fact keys that have no matching mapping row."""

    REPORT = "list them in quality.orphan_keys and go on"
    REFUSE = "list them, publish nothing and fail"
    IGNORE = "do not look for them"


def load_targets(
    store: Store,
    run_ts: datetime,
    targets: Sequence[Target] = BLOCKLISTS.targets,
    orphans: OrphanPolicy = OrphanPolicy.REPORT,
    rebuild: bool = False,
) -> None:
    """Load warehouse tables from the store's lake and write an audit record for each.

    Keys are computed rather than looked up, so all tables are staged in parallel. Each has its
    primary key validated and is then published, in the given order. If one fails, earlier tables
    stay published and audited; the next run catches up, because each table has its own watermark.
    With ``rebuild``, existing rows are ignored and the tables are fully reloaded from the lake.
    """
    store.create([*(target.table for target in targets), WAREHOUSE_AUDIT])
    tables = store.read_all({table for t in targets for table in (t.table, *t.lakes)})
    if rebuild:
        tables |= {target.table: tables[target.table].limit(0) for target in targets}

    with JobPool(store.spark) as pool:
        staging_futures = [
            pool.submit(_stage_target, store, target, tables, run_ts)
            for target in targets
        ]
        staged_writes = (future.result()[0] for future in staging_futures)
        foreign_key_check = pool.submit(
            _check_foreign_keys, store, targets, staged_writes, orphans
        )
        # Wait for the check before publishing only if it can reject the load.
        if orphans is OrphanPolicy.REFUSE:
            foreign_key_check.result()
        wait(staging_futures)
        _publish(store, staging_futures, run_ts)
    foreign_key_check.result()


def _publish(store: Store, staging_futures: Sequence[Future], run_ts: datetime) -> None:
    completed_steps = []
    try:
        for future in staging_futures:
            staged, step = future.result()
            store.publish(staged)
            completed_steps.append(step)
    finally:
        if completed_steps:
            audit.record_warehouse_steps(store, completed_steps, run_ts)


def _stage_target(
    store: Store, target: Target, tables: Tables, run_ts: datetime
) -> tuple[StagedWrite, audit.LoadStep]:
    """Stage a target's merged rows, counting them and validating keys during the write.

    In the rare case that a key has conflicting values, the merge is redone by key.
    """
    started_at = datetime.now(UTC)
    table = target.table
    has_invalid_key = F.col("clash") | any_of(
        F.col(column).isNull() for column in table.key
    )
    for by_key in (False, True):
        metrics = Observation()
        merged_df = merge_pending_delta(target, tables, run_ts, by_key).observe(
            metrics,
            F.count("*").alias("size"),
            F.count_if(has_invalid_key).alias("broken"),
        )
        staged = store.stage(table, merged_df.drop("clash"))
        if by_key or not _may_have_duplicate_keys(staged, metrics.get["size"]):
            break
    if invalid_count := metrics.get["broken"]:
        raise ConstraintError(
            f"{table.full_name}: {invalid_count} keys are repeated or null"
        )
    return staged, audit.LoadStep(
        table.name, started_at, datetime.now(UTC), metrics.get["size"]
    )


def _may_have_duplicate_keys(staged: StagedWrite, row_count: int) -> bool:
    """Check 64-bit key hashes for duplicates. A false positive only costs an exact merge by key."""
    key_columns = staged.table.key
    has_value_columns = set(staged.table.columns) != {
        *key_columns,
        ETL_TIMESTAMP_COLUMN,
    }
    return (
        has_value_columns
        and staged.rows.select(F.xxhash64(*key_columns)).distinct().count() < row_count
    )


def _check_foreign_keys(
    store: Store,
    targets: Sequence[Target],
    drafts: Iterable[StagedWrite],
    orphans: OrphanPolicy,
) -> None:
    """Check the staged facts against the staged mappings, falling back to the published ones.

    A fact table is skipped if any mapping table it references does not exist.
    """
    if orphans is OrphanPolicy.IGNORE:
        return
    tables = {staged.table: staged.rows for staged in drafts}
    mappings = {mapping for target in targets for _, mapping in target.foreign_keys}
    tables |= store.read_all(filter(store.has, mappings - set(tables)))
    facts = [
        target
        for target in targets
        if target.foreign_keys
        and all(mapping in tables for _, mapping in target.foreign_keys)
    ]
    if not facts:
        return
    store.replace({ORPHAN_KEYS: orphan_keys(tables, facts)})
    if orphan_count := store.read(ORPHAN_KEYS).count():
        message = (
            f"{orphan_count} fact keys have no mapping row; see {ORPHAN_KEYS.full_name}"
        )
        if orphans is OrphanPolicy.REFUSE:
            raise ConstraintError(message)
        log.warning(message)


def check_no_undeclared_tables(store: Store, model: Model) -> None:
    """Raise if a warehouse table is not in the model, since it may reference shared mappings."""
    declared = {table.name for table in (*model.warehouse, WAREHOUSE_AUDIT)}
    if undeclared := sorted(store.names(WAREHOUSE) - declared):
        raise ConstraintError(
            f"{store.root} also holds {', '.join(undeclared)}; pass its whole model"
        )


def read_warehouse_rows(store: Store, model: Model = BLOCKLISTS) -> DataFrame:
    """Return the union of all published mapping and fact rows."""
    return union_warehouse_tables(store.read_all(model.warehouse), model)


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Incrementally load both mappings and both facts from the lake, and return all their rows."""
    return read_warehouse_rows(_load_from_data_dir(spark, data_dir, location, run_ts))


def warehouse_load_audit(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Load the warehouse and return each table's resulting row count and load duration."""
    run_ts = resolve_run_timestamp(run_ts, location)
    store = _load_from_data_dir(spark, data_dir, location, run_ts)
    steps = audit.warehouse_steps(store.read(WAREHOUSE_AUDIT)).filter(
        F.col(ETL_TIMESTAMP_COLUMN) == F.lit(run_ts)
    )
    return steps.filter(
        F.col("table_name").isin([table.name for table in BLOCKLISTS.warehouse])
    )


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_ts: datetime | None = None,
    model: Model = BLOCKLISTS,
) -> DataFrame:
    """Run a full refresh of the warehouse from the lake, overwriting all existing rows."""
    store, run_ts = open_store_for_run(spark, data_dir, model.lakes, location, run_ts)
    check_no_undeclared_tables(store, model)
    load_targets(store, run_ts, model.targets, OrphanPolicy.REFUSE, rebuild=True)
    return read_warehouse_rows(store, model)


def load_ip_mapping(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Upsert IP addresses from recent lake rows into the IP mapping table, and return it."""
    return _load_single_target(spark, data_dir, location, run_ts, IP_MAPPING)


def load_url_mapping(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Upsert recent hosts from both lake tables into the URL mapping table, and return it."""
    return _load_single_target(spark, data_dir, location, run_ts, URL_MAPPING)


def load_ads_fact(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Upsert the hash keys of recent (IP, host) pairs into the ads fact table, and return it."""
    return _load_single_target(spark, data_dir, location, run_ts, ADS.fact)


def load_malware_fact(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Upsert the hash keys of recent malware hosts into the malware fact table, and return it."""
    return _load_single_target(spark, data_dir, location, run_ts, MALWARE.fact)


def clear_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview both fact tables without the rows the next load would reinsert. Publishes nothing."""
    tables = read_tables(
        spark, data_dir, (*BLOCKLISTS.lakes, ADS.fact.table, MALWARE.fact.table)
    )
    remaining = {
        fact.table: get_unaffected_rows(fact, tables) for fact in BLOCKLISTS.facts
    }
    return union_warehouse_tables(remaining).drop("value")


def _load_from_data_dir(
    spark: SparkSession, data_dir: str, location: str | None, run_ts: datetime
) -> Store:
    tables = (*BLOCKLISTS.data_tables, WAREHOUSE_AUDIT)
    store, run_ts = open_store_for_run(spark, data_dir, tables, location, run_ts)
    load_targets(store, run_ts)
    return store


def _load_single_target(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    run_ts: datetime,
    target: Target,
) -> DataFrame:
    store, run_ts = open_store_for_run(
        spark, data_dir, (*target.lakes, target.table), location, run_ts
    )
    load_targets(store, run_ts, [target])
    return store.read(target.table)
