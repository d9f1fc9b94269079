"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import hashlib
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from feedmart.jobs import expand_sql_fragments
from feedmart.model import (
    BLOCKLISTS,
    FEED_LINES,
    FEED_MANIFEST,
    FEED_RESPONSES,
    STAGED_RECORDS,
    Table,
)
from feedmart.operators.frames import create_local_df
from feedmart.session import build_session
from feedmart.sources.dataset import flat_name
from feedmart.sources.store import Store

INPUT_TABLES = (
    FEED_MANIFEST,
    FEED_RESPONSES,
    FEED_LINES,
    STAGED_RECORDS,
    *BLOCKLISTS.tables,
)


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local SparkSession that stores its files under ``base_dir``."""
    conf = {
        "spark.driver.memory": "6g",
        # On tiny inputs the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", conf)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths: disable auto-broadcast and lower skew and size thresholds."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("feedmart.operators.skew.ROWS_PER_SALT", 3)
        patch.setattr("feedmart.operators.skew.PROBE_FRACTION", 1.0)
        patch.setattr("feedmart.operators.skew.ROWS_PER_BLOCK", 2)
        patch.setattr("feedmart.operators.similarity.CROWD", 2)
        patch.setattr("feedmart.operators.records.PIECE_LENGTH", 40)
        with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield


def day(day_number: float) -> datetime:
    """Return 02:00 UTC on the given day of March 2024; days 0 and below fall in earlier months."""
    return datetime(2024, 3, 1, 2, tzinfo=UTC) + timedelta(days=day_number - 1)


def key(value: str | None) -> str:
    """Compute the hash key of a value without Spark."""
    return str(uuid.UUID(hashlib.md5((value or "").encode()).hexdigest()))


def make_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.struct))


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows, using a table's schema or a DDL schema string."""
    schema = (
        table_or_ddl.struct
        if isinstance(table_or_ddl, Table)
        else DataType.fromDDL(table_or_ddl)
    )
    return create_local_df(spark, rows, schema)


def populate_store(
    store: Store, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> None:
    """Overwrite the given tables and create any missing blocklist tables as empty tables."""
    store.replace(
        {
            table: make_df(store.spark, table, rows)
            for table, rows in rows_by_table.items()
        }
    )
    store.create(BLOCKLISTS.tables)


def downloads(spark: SparkSession, *feeds: tuple) -> tuple[DataFrame, DataFrame]:
    """Build a manifest and responses from ``(table_name, source, status, body)`` in load order."""
    manifest = [(position, *feed[:2]) for position, feed in enumerate(feeds)]
    unique_responses = dict.fromkeys(feed[1:] for feed in feeds)
    responses = [
        (i, *response, day(1), day(1)) for i, response in enumerate(unique_responses)
    ]
    return make_df(spark, FEED_MANIFEST, manifest), make_df(
        spark, FEED_RESPONSES, responses
    )


def make_archive_rows(
    source: str, run_day: float, lines: Iterable, status: int = 200
) -> list[tuple]:
    """Build the archive rows for one download, with arrival time equal to the run timestamp."""
    return [
        (source, day(run_day), status, n, line, day(run_day))
        for n, line in enumerate(lines, start=1)
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class ExecutedPlan(NamedTuple):
    """An action's physical plan: the final operator ``tree`` and per-operator ``details``."""

    tree: str
    details: str


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[ExecutedPlan]]:
    """Capture the plans of all actions run in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    plans = []
    first_execution_id = get_last_execution_id() + 1
    yield plans
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        plan_text = status_store.execution(execution_id).get().physicalPlanDescription()
        tree, _, details = plan_text.partition("\n\n")
        plans.append(ExecutedPlan(tree.split("\n+- == Initial Plan ==")[0], details))


def write_data_dir(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> str:
    """Write the input tables as Parquet to a flat data directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        path = data_dir / f"{flat_name(table)}.parquet"
        pq.write_table(make_arrow_table(table, rows_by_table.get(table, ())), path)
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in a flat data directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{flat_name(table)}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {flat_name(table)} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def query_cte(data_dir: str, fragment: str, select_sql: str) -> list[tuple]:
    """Run a SELECT against one of the library's shared CTE fragments and return its rows."""
    return collect_tuples(
        run_sql(
            expand_sql_fragments("WITH {{" + fragment + "}} " + select_sql), data_dir
        )
    )


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps cast to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    """Collect all rows into a multiset, counting duplicates and ignoring order."""
    return Counter(collect_tuples(result))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match exactly, including duplicates, in any order."""
    actual_rows = collect_multiset(actual)
    expected_rows = Counter(expected)
    assert (
        actual_rows == expected_rows
    ), f"extra {actual_rows - expected_rows}, missing {expected_rows - actual_rows}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats within a tolerance."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{actual.schema} is not {expected.schema}"
    actual_rows = collect_multiset(actual)
    expected_rows = collect_multiset(expected)
    extra = sorted((actual_rows - expected_rows).elements(), key=_non_float_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_non_float_sort_key)
    assert len(extra) == len(missing), f"extra {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def roc_auc(labelled_scores: Iterable[tuple[bool, float]]) -> float:
    """Compute ROC AUC from ``(label, score)`` pairs, counting ties as half."""
    counts = Counter(labelled_scores)
    u_statistic = negatives = 0
    for score in sorted({score for _, score in counts}):
        u_statistic += counts[True, score] * (negatives + counts[False, score] / 2)
        negatives += counts[False, score]
    return u_statistic / (negatives * (counts.total() - negatives))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _non_float_sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
