"""Schema migrations for lake tables that preserve all existing rows.

Migrations are numbered, applied in order and recorded in the store. Each rewrites its tables in
full and is recorded only after they are published, so an interrupted migration is simply reapplied.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.functions.lines import inline_comment
from feedmart.model import (
    ADS,
    APPLIED_MIGRATIONS,
    BLOCKLISTS,
    FEED_LINES,
    FEED_MANIFEST,
    Table,
)
from feedmart.operators.frames import create_local_df, union_with_label
from feedmart.operators.records import (
    map_tokens_to_fields,
    filter_successful_downloads,
    deduplicate_manifest,
    route_to_tables,
    tokenize,
)
from feedmart.operators.shares import rebalance_by_feed_section
from feedmart.operators.skew import skew_join
from feedmart.scratch import materialize
from feedmart.sources.dataset import open_store, read_tables
from feedmart.sources.store import Store


@dataclass(frozen=True)
class Migration:
    """A migration that adds a nullable string ``column`` to ``lakes``.

    The column is backfilled by applying ``value(source, line)`` to each row's source line.
    """

    number: int
    column: str
    lakes: tuple[Table, ...]
    value: Callable[[Column, Column], Column]


MIGRATIONS = (
    Migration(1, "source", BLOCKLISTS.lakes, lambda source, line: source),
    Migration(2, "comment", (ADS.lake,), inline_comment),
)


def get_migrated_table(
    lake_table: Table, migrations: Sequence[Migration] = MIGRATIONS
) -> Table:
    """Return the lake table's definition with the migrations applied."""
    return lake_table.widened(
        *(migration.column for migration in migrations if lake_table in migration.lakes)
    )


def migrate(
    store: Store,
    manifest: DataFrame,
    lines: DataFrame,
    migrations: Sequence[Migration] = MIGRATIONS,
    refill: bool = False,
) -> list[int]:
    """Apply the pending migrations using one pass over the archive, and return their numbers.

    Each row is backfilled from the most recently loaded line that produced exactly its fields; if
    there is none, its new columns are null. Later loads preserve these values and leave them null
    for new records. Set ``refill`` to reapply all migrations and backfill those records too.
    """
    store.create([APPLIED_MIGRATIONS])
    recorded_numbers = {
        row.number for row in store.read(APPLIED_MIGRATIONS).select("number").collect()
    }

    def is_applied(migration: Migration) -> bool:
        columns_per_table = (store.stored_columns(table) for table in migration.lakes)
        is_recorded = migration.number in recorded_numbers and not refill
        return is_recorded and all(
            migration.column in columns for columns in columns_per_table
        )

    ordered = sorted(migrations, key=lambda migration: migration.number)
    first_pending = next(
        (i for i, migration in enumerate(ordered) if not is_applied(migration)), None
    )
    if first_pending is None:
        return []
    backfill_values = materialize(
        _compute_backfill_values(manifest, lines, ordered[first_pending:])
    )
    for index, migration in enumerate(ordered[first_pending:], start=first_pending):
        migrated_dfs = {}
        for table in migration.lakes:
            values = backfill_values.filter(F.col("table_name") == table.name)
            values = values.select(*table.key, f"values.{migration.column}")
            lake_df = store.read(get_migrated_table(table, ordered[:index]))
            migrated_table = get_migrated_table(table, ordered[: index + 1])
            migrated_dfs[migrated_table] = skew_join(lake_df, values, table.key, "left")
        store.replace(migrated_dfs)
        now = datetime.now(UTC)
        history_rows = [
            (migration.number, table.name, migration.column, now)
            for table in migration.lakes
        ]
        history_df = create_local_df(
            store.spark, history_rows, APPLIED_MIGRATIONS.struct
        )
        store.append({APPLIED_MIGRATIONS: history_df})
    return [migration.number for migration in ordered[first_pending:]]


def migrate_lake_schema(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill each entry's source feed and inline comment from the archive, and return the lake.

    Runs the migrations a second time to verify that none are still pending.
    """
    store = open_store(spark, data_dir, BLOCKLISTS.lakes, location)
    archive = read_tables(spark, data_dir, (FEED_MANIFEST, FEED_LINES)).values()
    migrate(store, *archive)
    if migrate(store, *archive):
        raise RuntimeError(
            f"the lake in {store.root} changed while it was being migrated"
        )
    migrated_df = union_with_label(
        {
            table.name: store.read(get_migrated_table(table))
            for table in BLOCKLISTS.lakes
        }
    )
    return migrated_df.select("table_name", *get_migrated_table(ADS.lake).columns)


def _compute_backfill_values(
    manifest: DataFrame, lines: DataFrame, migrations: Sequence[Migration]
) -> DataFrame:
    """Compute the backfill ``values`` per table and distinct record from its latest source line."""
    source, line = F.col("source"), F.col("line")
    values = F.struct(
        *(
            migration.value(source, line).alias(migration.column)
            for migration in migrations
        )
    )
    tokens = tokenize(_get_latest_line_occurrences(lines).withColumn("values", values))
    records = map_tokens_to_fields(
        route_to_tables(tokens, deduplicate_manifest(manifest), keys_from=lines)
    )
    latest_values = F.max_by("values", F.struct("run_ts", "last_pos", "line_no"))
    return records.groupBy("table_name", *BLOCKLISTS.value_columns).agg(
        latest_values.alias("values")
    )


def _get_latest_line_occurrences(lines: DataFrame) -> DataFrame:
    """Deduplicate by ``source`` and ``line``, keeping the latest ``(run_ts, line_no)``."""
    # Pack run and line number into one sort key, nulls first. A struct would prevent hash aggregation.
    run_micros = F.coalesce(F.unix_micros("run_ts"), F.lit(-(2**62))).cast(
        "decimal(19)"
    )
    sort_key = run_micros * F.lit(Decimal(2**64)) + F.coalesce(
        "line_no", F.lit(-(2**63))
    )
    return (
        rebalance_by_feed_section(filter_successful_downloads(lines, "line"))
        .groupBy("source", "line")
        .agg(
            F.max("run_ts").alias("run_ts"),
            F.max_by("line_no", sort_key).alias("line_no"),
        )
    )
