"""Helpers for adding computed columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedmart.operators.skew import skew_join
from feedmart.scratch import materialize

# Approximate amount of text processed in Python at once. Longer texts are never split.
MAX_BATCH_CHARS = 250_000
MAX_BATCH_ROWS = 256

# Assumes a few numeric columns per row, which keeps the broadcast under 100 MB.
BROADCAST_ROWS = 1_000_000


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "_result")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def make_text_udf(
    batch_fn: Callable[[list[str]], Iterable], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF from ``batch_fn``, which takes full texts and returns one result each.

    Nulls become empty strings, and invalid UTF-8 bytes become U+FFFD. Arrow batches are split
    into smaller batches to bound memory usage.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(list(batch_fn(batch)), arrow_type) for batch in _batch_texts(texts)
        ]
        return pa.concat_arrays(chunks) if chunks else pa.array([], arrow_type)

    text_udf = F.arrow_udf(apply, return_type)
    return lambda text: text_udf(F.make_valid_utf8(text))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized, fixed-width DataFrame if its row count is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Materialize and join a fixed-width lookup: broadcast it if small, else use a skew join."""
    return materialized_lookup_join(df, materialize(lookup_df), join_key, how)


def materialized_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup_join`, for a lookup table that is already materialized."""
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), join_key, how)
    return skew_join(df, lookup_df, [join_key], how)


def _batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    batch, char_count = [], 0
    for value in texts:
        batch.append(value.as_py() or "")
        char_count += len(batch[-1])
        if char_count >= MAX_BATCH_CHARS or len(batch) == MAX_BATCH_ROWS:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch
