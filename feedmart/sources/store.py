"""Table store: versioned Parquet tables under one root, each published atomically."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.files import FileSystem
from feedmart.model import APPLIED_MIGRATIONS, Table
from feedmart.operators.constraints import enforce_schema
from feedmart.operators.frames import Tables
from feedmart.operators.skew import skew_join
from feedmart.scratch import HIGH_COMPRESSION_CODEC
from feedmart.session import JobPool
from feedmart.sources.versions import POINTERS_DIR, Version, VersionedFolder

log = logging.getLogger(__name__)

# Compact a table after this many appends to limit the number of folders that readers must list.
MAX_APPENDS = 30


@dataclass(frozen=True)
class StagedWrite:
    """A table version that is written and ready for validation, but not yet visible to readers."""

    table: Table
    version: Version
    rows: DataFrame


class Store:
    """Manages the tables under ``root``, laid out as ``<root>/<schema>/<table>``.

    With a ``catalog_prefix``, which may be ``''``, tables are also registered in Spark's catalog as
    ``<prefix><schema>.<table>`` for use from SQL. Each table supports one writer at a time.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)
        self._catalog_prefix = catalog_prefix

    def folder(self, table: Table) -> VersionedFolder:
        """Return the folder that holds all versions of a table."""
        return VersionedFolder(
            self.spark, f"{self.root}/{table.schema}/{table.name}", self.files
        )

    def has(self, table: Table) -> bool:
        """Return True if the table exists."""
        return self.folder(table).current() is not None

    def names(self, schema: str) -> set[str]:
        """Return the names of all tables in a schema, regardless of where they were declared."""
        pointer_dirs = self.files.paths(f"{self.root}/{schema}/*/{POINTERS_DIR}")
        return {path.split("/")[-2] for path in pointer_dirs}

    def stored_columns(self, table: Table) -> list[str]:
        """Return the columns in a written table's Parquet files, including undeclared ones."""
        return self.spark.read.parquet(self.folder(table).published().path).columns

    def create(self, tables: Iterable[Table]) -> None:
        """Create any missing schemas and tables without modifying existing rows."""
        with JobPool(self.spark) as pool:
            list(pool.map(self._create, tables))

    def adopt(self, table: Table, *paths: str) -> None:
        """Initialize a table from existing Parquet files, which are never copied or modified."""
        enforce_schema(self.spark.read.parquet(*paths), table)
        fs = FileSystem(self.spark, paths[0])
        self._publish(table, Version(1, tuple(map(fs.absolute, paths))))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later loads do not change the result."""
        return self._scan(table, self.folder(table).published())

    def read_all(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        """Read the current snapshot of each table."""
        return {table: self.read(table) for table in tables}

    def stage(self, table: Table, df: DataFrame) -> StagedWrite:
        """Write the table's next version without publishing it.

        Columns added by migrations are carried over by key, even if ``table`` does not declare them.
        """
        df = enforce_schema(df, table)
        if added_columns := self._undeclared_columns(table):
            existing_by_key = self.read(table.widened(*added_columns)).groupBy(
                *table.key
            )
            added_values_df = existing_by_key.agg(
                *(F.max(column).alias(column) for column in added_columns)
            )
            df = skew_join(df, added_values_df, table.key, "left").select(
                *table.columns, *added_columns
            )
        return self._write(table, self.folder(table).draft(), df)

    def publish(self, staged_write: StagedWrite) -> None:
        """Make a staged write visible to readers."""
        self._publish(staged_write.table, staged_write.version)

    def replace(self, table_dfs: Tables) -> None:
        """Stage table overwrites concurrently and, if all succeed, publish them in order."""
        self._stage_and_publish(self.stage, table_dfs)

    def append(self, table_dfs: Tables) -> None:
        """Like :meth:`replace`, but keep the existing rows."""
        self._stage_and_publish(self._stage_addition, table_dfs)

    def unused(self) -> list[str]:
        """Return the paths of all superseded table versions, for cleanup by a retention job."""
        pointer_dirs = self.files.paths(f"{self.root}/*/*/{POINTERS_DIR}")
        folders = (
            VersionedFolder(self.spark, path.removesuffix(POINTERS_DIR))
            for path in pointer_dirs
        )
        return [path for folder in folders for path in folder.unused()]

    def catalog_name(self, table: Table) -> str:
        """Return the table's qualified name in the Spark catalog."""
        return f"{self._catalog_schema(table)}.`{table.name}`"

    def _undeclared_columns(self, table: Table) -> list[str]:
        if table.schema != APPLIED_MIGRATIONS.schema or not self.has(
            APPLIED_MIGRATIONS
        ):
            return []
        migrations_df = self.read(APPLIED_MIGRATIONS).filter(
            F.col("table_name") == table.name
        )
        migration_rows = sorted(set(migrations_df.select("number", "column").collect()))
        return [column for _, column in migration_rows if column not in table.columns]

    def _stage_and_publish(
        self, stage_fn: Callable[..., StagedWrite], table_dfs: Tables
    ) -> None:
        with JobPool(self.spark) as pool:
            staged_writes = list(
                pool.map(stage_fn, table_dfs.keys(), table_dfs.values())
            )
        for staged_write in staged_writes:
            self.publish(staged_write)

    def _stage_addition(self, table: Table, df: DataFrame) -> StagedWrite:
        """Stage an append, rewriting the table if it needs compaction or has external files."""
        folder = self.folder(table)
        version = folder.draft(extend=True)
        if len(version.paths) > MAX_APPENDS or not version.paths[0].startswith(
            f"{folder.root}/"
        ):
            return self.stage(
                table, self.read(table).unionByName(enforce_schema(df, table))
            )
        return self._write(table, version, enforce_schema(df, table))

    def _write(self, table: Table, version: Version, df: DataFrame) -> StagedWrite:
        df.write.parquet(version.path, compression=HIGH_COMPRESSION_CODEC)
        return StagedWrite(table, version, self._scan(table, version))

    def _catalog_schema(self, table: Table) -> str:
        if self._catalog_prefix is None:
            raise ValueError("this store was opened without a catalog prefix")
        return f"`{self._catalog_prefix}{table.schema}`"

    def _scan(self, table: Table, version: Version) -> DataFrame:
        return self.spark.read.schema(table.struct).parquet(*version.paths)

    def _create(self, table: Table) -> None:
        folder = self.folder(table)
        if version := folder.current():
            self._register(table, version)
        else:
            empty_version = folder.draft()
            self.files.make_folder(empty_version.path)
            self._publish(table, empty_version)

    def _publish(self, table: Table, version: Version) -> None:
        self.folder(table).publish(version)
        self._register(table, version)
        log.info("published %s, version %d", table.full_name, version.number)

    def _register(self, table: Table, version: Version) -> None:
        if self._catalog_prefix is None:
            return
        name = self.catalog_name(table)
        location = _quote_sql_string(version.pattern)
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            return
        schema_location = _quote_sql_string(f"{self.root}/{table.schema}")
        columns_ddl = ", ".join(
            f"`{field.name}` {field.type.simpleString()}" for field in table.fields
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._catalog_schema(table)} LOCATION {schema_location}"
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION {location}"
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
