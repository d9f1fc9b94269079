"""Checks for constraints Parquet does not enforce: schema, length, primary key and foreign key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.columns import any_of
from feedmart.model import Table, Target
from feedmart.operators.frames import Tables, union_all


class SchemaError(ValueError):
    """Raised when a DataFrame does not match its table's declared schema."""


class ConstraintError(ValueError):
    """Raised when a constraint violation prevents a table from being published."""


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select columns in declared order. Raise on missing or extra columns and type mismatches."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"extra column {name}" for name in actual_types if name not in table.columns
    ]
    for field in table.fields:
        if field.name not in actual_types:
            errors.append(f"missing column {field.name}")
        elif actual_types[field.name] != field.type:
            actual = actual_types[field.name].simpleString()
            expected = field.type.simpleString()
            errors.append(f"column {field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table.full_name}: {'; '.join(errors)}")
    return df if df.columns == table.columns else df.select(table.columns)


def value_length(value: Column | str) -> Column:
    """Return the length in characters, excluding trailing spaces."""
    return F.length(F.rtrim(value))


def is_too_long(value: Column | str, limit: Column) -> Column:
    """Return true if a value exceeds its limit. The cheap byte check short-circuits most rows."""
    return F.coalesce(
        (F.octet_length(value) > limit) & (value_length(value) > limit), F.lit(False)
    )


def apply_length_limits(df: DataFrame, limits: Mapping[str, Column | int]) -> DataFrame:
    """Apply ``VARCHAR(n)`` rules: trim excess trailing spaces, flag other overflow as ``too_long``.

    Flagged values are not truncated, so they can be reported in full.
    """
    limit_exprs = {name: F.lit(limit) for name, limit in limits.items()}
    trimmed_cols = {
        name: F.when(
            (F.octet_length(name) > limit) & (value_length(name) <= limit),
            F.left(name, limit),
        ).otherwise(F.col(name))
        for name, limit in limit_exprs.items()
    }
    too_long = any_of(is_too_long(name, limit) for name, limit in limit_exprs.items())
    return df.withColumns({**trimmed_cols, "too_long": too_long})


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with ``row_count`` and ``has_null``."""
    has_null = any_of(F.col(column).isNull() for column in key_cols)
    counts_df = df.groupBy(*key_cols).agg(
        F.count("*").alias("row_count"), has_null.alias("has_null")
    )
    return counts_df.filter((F.col("row_count") > 1) | F.col("has_null"))


def orphan_keys(tables: Tables, facts: Iterable[Target]) -> DataFrame:
    """Return foreign keys missing from their mapping tables, with the fact row count for each.

    Facts are aggregated by key before the join, so even a hot key contributes only one row.
    """
    return union_all(
        tables[fact.table]
        .groupBy(F.col(column).alias("hash_key"))
        .agg(F.count("*").alias("fact_rows"))
        .filter(F.col("hash_key").isNotNull())
        .join(tables[mapping], "hash_key", "left_anti")
        .select(
            F.lit(fact.table.name).alias("table_name"),
            F.lit(column).alias("key_column"),
            "*",
        )
        for fact in facts
        for column, mapping in fact.foreign_keys
    )
