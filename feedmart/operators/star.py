"""Transformations between the lake and the star schema of mapping and fact tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.keys import (
    KEY_LENGTH,
    key_name,
    mapping_columns,
    pack_key,
    unpack_key,
)
from feedmart.model import BLOCKLISTS, ETL_TIMESTAMP_COLUMN, Model, Table, Target
from feedmart.operators.frames import Tables, union_all, union_with_label
from feedmart.operators.incremental import (
    delete_matching,
    get_high_watermark,
    restamp,
    filter_since_watermark,
    with_etl_timestamp,
    upsert_unique,
)
from feedmart.operators.skew import skew_join


def select_lake_values(target: Target, lakes: Tables) -> DataFrame:
    """Union the target's source columns and ETL timestamp from all of its lake tables."""
    return union_all(
        lakes[lake].select(*target.columns, ETL_TIMESTAMP_COLUMN)
        for lake in target.lakes
    )


def derive_target_rows(target: Target, lake_values: DataFrame) -> DataFrame:
    """Project lake values to the target schema, keeping duplicates and lake ETL timestamps."""
    return lake_values.select(*target.derive(*target.columns), ETL_TIMESTAMP_COLUMN)


def get_pending_delta(target: Target, tables: Tables) -> DataFrame:
    """Return the keyed lake rows for the next load, since the high watermark if incremental."""
    watermark = get_high_watermark(tables[target.table]) if target.incremental else None
    lake_values = filter_since_watermark(
        select_lake_values(target, tables), watermark
    ).drop(ETL_TIMESTAMP_COLUMN)
    if target.is_repetitive:
        lake_values = lake_values.distinct()
    return lake_values.select(*target.derive(*target.columns))


def get_unaffected_rows(target: Target, tables: Tables) -> DataFrame:
    """Return the target's stored rows that its next load will not modify."""
    return delete_matching(
        tables[target.table], get_pending_delta(target, tables), target.table.key
    )


def pack_hash_keys(df: DataFrame, table: Table, value: str | None = None) -> DataFrame:
    """Encode the table's hash keys with :func:`pack_key` to reduce shuffle size."""
    return df.withColumns(
        {key: pack_key(F.col(key), value) for key in _hash_key_columns(table)}
    )


def unpack_hash_keys(
    df: DataFrame, table: Table, value: str | None = None
) -> DataFrame:
    """Restore the hash keys encoded by :func:`pack_hash_keys`."""
    return df.withColumns(
        {key: unpack_key(F.col(key), value) for key in _hash_key_columns(table)}
    )


def merge_pending_delta(
    target: Target, tables: Tables, run_ts: datetime, by_key: bool = False
) -> DataFrame:
    """Upsert the pending delta into the target at ``run_ts``, adding a ``clash`` column.

    By default entire rows are matched, which avoids a sort. Only ``by_key`` also overwrites a row
    that has the same key but a different value.
    """
    table = target.table
    stored = tables[table]
    delta = with_etl_timestamp(get_pending_delta(target, tables), run_ts)
    if by_key:
        return upsert_unique(stored, delta, table.key)
    value_col = target.columns[0] if target.derive is mapping_columns else None
    merged = restamp(
        pack_hash_keys(stored, table, value_col),
        pack_hash_keys(delta, table, value_col),
    )
    return unpack_hash_keys(merged, table, value_col)


def compare_keys(target: Target, lake_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``lake_rows`` and ``stored_rows`` counts and ``last_stamp`` per key of either side.

    Uses a single aggregation instead of a join, so duplicates are combined before the shuffle.
    """
    key_cols = target.table.key
    sides = {
        "lake": lake_rows.select(*key_cols, ETL_TIMESTAMP_COLUMN),
        "stored": stored.select(*key_cols, ETL_TIMESTAMP_COLUMN),
    }
    return (
        union_with_label(sides, "side")
        .groupBy(*key_cols)
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(f"{side}_rows")
                for side in sides
            ),
            F.max(ETL_TIMESTAMP_COLUMN).alias("last_stamp"),
        )
    )


def join_mappings(fact: Target, tables: Tables) -> DataFrame:
    """Left join a fact to its mappings, adding each value ``c`` and its ETL timestamp ``c_ts``.

    No row is dropped; ``resolved`` is false if any of its foreign keys has no mapping row.
    """
    facts = tables[fact.table]
    joined = facts.withColumn("resolved", F.lit(True))
    for column, (key, mapping) in zip(fact.columns, fact.foreign_keys, strict=True):
        renames = {"hash_key": key, ETL_TIMESTAMP_COLUMN: f"{column}_ts"}
        lookup = (
            tables[mapping].withColumnsRenamed(renames).withColumn("found", F.lit(True))
        )
        joined = (
            skew_join(joined, lookup, [key], "left", keys_from=facts)
            .withColumn("resolved", F.col("resolved") & F.col("found").isNotNull())
            .drop("found")
        )
    return joined


def denormalize_facts(tables: Tables, model: Model = BLOCKLISTS) -> DataFrame:
    """Union all fact tables with their keys and mapped values. Missing keys are ``''``."""
    key_cols = [key_name(column) for column in model.value_columns]
    facts = union_with_label(
        {fact.table.name: join_mappings(fact, tables) for fact in model.facts}
    )
    columns = [
        "table_name",
        *key_cols,
        *model.value_columns,
        "resolved",
        ETL_TIMESTAMP_COLUMN,
    ]
    return facts.fillna("", key_cols).select(columns)


def union_warehouse_tables(tables: Tables, model: Model = BLOCKLISTS) -> DataFrame:
    """Union mappings and facts into ``table_name``, all keys, ``value`` and the ETL timestamp.

    Missing keys are ``''``, and ``value`` is null for facts.
    """
    dfs_by_table = {}
    for mapping in model.mappings:
        if mapping.table in tables:
            (column,) = mapping.columns
            renames = {"hash_key": key_name(column), column: "value"}
            dfs_by_table[mapping.table.name] = tables[mapping.table].withColumnsRenamed(
                renames
            )
    for fact in model.facts:
        dfs_by_table[fact.table.name] = tables[fact.table].withColumn(
            "value", F.lit(None).cast("string")
        )
    key_cols = [key_name(column) for column in model.value_columns]
    return (
        union_with_label(dfs_by_table)
        .fillna("", key_cols)
        .select("table_name", *key_cols, "value", ETL_TIMESTAMP_COLUMN)
    )


def _hash_key_columns(table: Table) -> list[str]:
    return [column for column in table.key if table.limits.get(column) == KEY_LENGTH]
