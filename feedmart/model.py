"""Central definitions of all tables.

A :class:`RecordType` defines the fields of one blocklist type. Its lake, fact and mapping tables
are all derived from it, so adding a blocklist type takes a single declaration.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedmart.functions.keys import KEY_LENGTH, fact_columns, key_name, mapping_columns

# Database schema names.
LANDING = "landing"
LAKE = "datalake"
WAREHOUSE = "dwh"
QUALITY = "quality"
HISTORY = "history"
MONITORING = "monitoring"

# Identifies the ETL run that loaded a row.
ETL_TIMESTAMP_COLUMN = "etl_timestamp"

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        limit: the maximum length in characters, excluding trailing spaces.
        renamed: if not empty, the name under which the column is stored.
        repetitive: a skew hint that a few values dominate. Affects query plans, never results.
    """

    name: str
    type: DataType = TEXT
    limit: int | None = None
    renamed: str = ""
    repetitive: bool = False

    @property
    def stored(self) -> Field:
        return replace(self, name=self.renamed or self.name, renamed="")


@dataclass(frozen=True)
class Table:
    """A table definition: database schema, name, ordered columns and primary key."""

    schema: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def full_name(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def limits(self) -> dict[str, int]:
        return {
            field.name: field.limit for field in self.fields if field.limit is not None
        }

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def widened(self, *columns: str) -> Table:
        """Return a copy of this table with additional nullable string columns."""
        return replace(self, fields=(*self.fields, *map(Field, columns)))


@dataclass(frozen=True)
class Target:
    """A warehouse table and its source lake tables.

    ``derive(*columns)`` transforms the source columns of any of ``lakes`` into the target columns,
    excluding the ETL timestamp. ``foreign_keys`` pairs key columns with the mapping tables they
    reference. If ``incremental`` is false, loads ignore the watermark and read all lake rows.
    """

    table: Table
    lakes: tuple[Table, ...]
    columns: tuple[str, ...]
    derive: Callable[..., list[Column]]
    foreign_keys: tuple[tuple[str, Table], ...] = ()
    incremental: bool = True

    @property
    def is_repetitive(self) -> bool:
        """True if many lake rows map to each target row."""
        fields = (field for lake in self.lakes for field in lake.fields)
        return all(field.repetitive for field in fields if field.name in self.columns)


ETL_TIMESTAMP_FIELD = Field(ETL_TIMESTAMP_COLUMN, TIMESTAMP)


def build_mapping_table(column: str) -> Table:
    """Define the dimension table that maps hash keys to the values of a lake column."""
    fields = (
        Field("hash_key", limit=KEY_LENGTH),
        Field(column, limit=255),
        ETL_TIMESTAMP_FIELD,
    )
    return Table(WAREHOUSE, f"{key_name(column)}_mapping", fields, ("hash_key",))


@dataclass(frozen=True)
class RecordType:
    """A blocklist type. Feeds are listed in the manifest under its ``name``."""

    name: str
    fields: tuple[Field, ...]

    @property
    def lake(self) -> Table:
        """The lake table: all ingested records, each with the timestamp of its last-seen run."""
        fields = tuple(field.stored for field in self.fields)
        return Table(
            LAKE,
            self.name,
            (*fields, ETL_TIMESTAMP_FIELD),
            tuple(f.name for f in fields),
        )

    @property
    def fact(self) -> Target:
        """The fact table target: the lake records with their values replaced by hash keys."""
        columns = self.lake.key
        keys = tuple(map(key_name, columns))
        fields = (Field(key, limit=KEY_LENGTH) for key in keys)
        table = Table(WAREHOUSE, self.name, (*fields, ETL_TIMESTAMP_FIELD), keys)
        foreign_keys = tuple(
            (key_name(column), build_mapping_table(column)) for column in columns
        )
        return Target(table, (self.lake,), columns, fact_columns, foreign_keys)


@dataclass(frozen=True)
class Model:
    """A deployment's data model: its record types and any custom warehouse tables."""

    record_types: tuple[RecordType, ...]
    custom_targets: tuple[Target, ...] = ()

    def with_record_type(self, record_type: RecordType) -> Model:
        """Return a copy of this model with an additional record type."""
        return replace(self, record_types=(*self.record_types, record_type))

    def with_target(self, target: Target) -> Model:
        """Return a copy of this model with an additional warehouse target, loaded last."""
        return replace(self, custom_targets=(*self.custom_targets, target))

    @property
    def lakes(self) -> tuple[Table, ...]:
        return tuple(record_type.lake for record_type in self.record_types)

    @property
    def value_columns(self) -> list[str]:
        """The distinct record columns across all lake tables."""
        return list(dict.fromkeys(column for lake in self.lakes for column in lake.key))

    def mapping(self, column: str) -> Target:
        """Return the mapping target for a column, shared by all lake tables that contain it."""
        lakes = tuple(lake for lake in self.lakes if column in lake.key)
        return Target(build_mapping_table(column), lakes, (column,), mapping_columns)

    @property
    def mappings(self) -> tuple[Target, ...]:
        return tuple(map(self.mapping, self.value_columns))

    @property
    def facts(self) -> tuple[Target, ...]:
        return tuple(record_type.fact for record_type in self.record_types)

    @property
    def targets(self) -> tuple[Target, ...]:
        """The warehouse targets in publish order: mappings before the facts that reference them."""
        return (*self.mappings, *self.facts, *self.custom_targets)

    @property
    def data_tables(self) -> tuple[Table, ...]:
        """The lake and warehouse tables, excluding audit tables."""
        return (*self.lakes, *self.warehouse)

    @property
    def warehouse(self) -> tuple[Table, ...]:
        return tuple(target.table for target in self.targets)

    @property
    def tables(self) -> tuple[Table, ...]:
        return (*self.lakes, LAKE_AUDIT, *self.warehouse, WAREHOUSE_AUDIT)


# Audit tables. Each row records one step of a run and its outcome.
_STEP_FIELDS = (
    ETL_TIMESTAMP_FIELD,
    Field("stage", limit=20),
    Field("schema", limit=10),
    Field("table_name", limit=20),
)
_STEP_KEY = tuple(field.name for field in _STEP_FIELDS)
_METRIC_FIELDS = (
    Field("res_row_count", BIGINT),
    Field("execution_time_min", DOUBLE),
    Field("load_timestamp", TIMESTAMP),
)

LAKE_STAGE = "populate_datalake"
LAKE_AUDIT = Table(
    LAKE,
    "build_datalake_statistics",
    (
        *_STEP_FIELDS,
        Field("source", limit=255),
        Field("inserting_row_count", BIGINT),
        *_METRIC_FIELDS,
    ),
    (*_STEP_KEY, "source"),
)
WAREHOUSE_STAGE = "populate_dwh"
WAREHOUSE_AUDIT = Table(
    WAREHOUSE, "build_dwh_statistics", (*_STEP_FIELDS, *_METRIC_FIELDS), _STEP_KEY
)

# The two built-in record types.
IP = Field("ip", limit=20, repetitive=True)
URL = Field("url", limit=255)
ADS = RecordType("ads_and_trackers", (IP, URL))
MALWARE = RecordType("malware", (URL,))
BLOCKLISTS = Model((ADS, MALWARE))
IP_MAPPING = BLOCKLISTS.mapping("ip")
URL_MAPPING = BLOCKLISTS.mapping("url")

# Landing tables: the feed manifest, download responses, archived feed lines and staged records.
FEED_MANIFEST = Table(
    LANDING,
    "feed_manifest",
    (Field("source_pos", BIGINT), Field("table_name"), Field("source")),
    ("source_pos",),
)
FEED_RESPONSES = Table(
    LANDING,
    "feed_responses",
    (
        Field("response_id", BIGINT),
        Field("source"),
        Field("status", INT),
        Field("body"),
        Field("started_at", TIMESTAMP),
        Field("finished_at", TIMESTAMP),
    ),
    ("response_id",),
)
FEED_LINES = Table(
    LANDING,
    "feed_lines",
    (
        Field("source"),
        Field("run_ts", TIMESTAMP),
        Field("status", INT),
        Field("line_no", BIGINT),
        Field("line"),
        Field("landed_at", TIMESTAMP),
    ),
)
STAGED_RECORDS = Table(
    LANDING,
    "staged_records",
    (Field("record_id", BIGINT), Field("table_name"), Field("payload")),
    ("record_id",),
)

# Data quality issues detected during loads.
REJECTED_RECORDS = Table(
    QUALITY,
    "rejected_records",
    (ETL_TIMESTAMP_FIELD, Field("table_name"), Field("source"), Field("record")),
    (ETL_TIMESTAMP_COLUMN, "table_name", "source", "record"),
)
APPLIED_MIGRATIONS = Table(
    LAKE,
    "applied_migrations",
    (
        Field("number", INT),
        Field("table_name"),
        Field("column"),
        Field("applied_at", TIMESTAMP),
    ),
    ("number", "table_name", "applied_at"),
)
ORPHAN_KEYS = Table(
    QUALITY,
    "orphan_keys",
    (
        Field("table_name"),
        Field("key_column"),
        Field("hash_key"),
        Field("fact_rows", BIGINT),
    ),
    ("table_name", "key_column", "hash_key"),
)
