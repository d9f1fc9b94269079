"""Tests for schema, column length, primary key and foreign key constraints."""

from __future__ import annotations

import pytest

from feedmart.model import ADS, BLOCKLISTS, IP_MAPPING, MALWARE, URL_MAPPING
from feedmart.operators.constraints import (
    SchemaError,
    enforce_schema,
    find_key_violations,
    orphan_keys,
    apply_length_limits,
)
from tests.support import assert_rows_equal, day, make_df


def test_enforce_schema_puts_columns_in_declared_order(spark):
    df = make_df(spark, "etl_timestamp TIMESTAMP, url STRING", [(None, "a")])
    assert_rows_equal(enforce_schema(df, MALWARE.lake), [("a", None)])


@pytest.mark.parametrize(
    ("schema", "problem"),
    [
        ("url STRING", "missing column etl_timestamp"),
        ("URL STRING, etl_timestamp TIMESTAMP", "extra column URL; missing column url"),
        ("url INT, etl_timestamp TIMESTAMP", "column url is int, not string"),
    ],
)
def test_enforce_schema_raises_on_mismatch(spark, schema, problem):
    with pytest.raises(SchemaError, match=problem):
        enforce_schema(make_df(spark, schema, []), MALWARE.lake)


def test_length_limits_count_characters_and_truncate_only_trailing_spaces(spark):
    values = [None, "abc", "\U0001f600" * 3, "é ", "ab    ", "abc\t", " abc", "abcd  "]
    assert_rows_equal(
        apply_length_limits(make_df(spark, "value STRING", zip(values)), {"value": 3}),
        [
            *((value, False) for value in (None, "abc", "\U0001f600" * 3, "é ", "ab ")),
            *((value, True) for value in ("abc\t", " abc", "abcd  ")),
        ],
    )


def test_detects_duplicate_and_null_keys(spark):
    rows = [("", "a"), ("", "a"), ("", "A"), (None, "a"), (None, None), (None, None)]
    assert_rows_equal(
        find_key_violations(
            make_df(spark, "ip STRING, url STRING", rows), ["ip", "url"]
        ),
        [("", "a", 2, False), (None, "a", 1, True), (None, None, 2, True)],
    )


def test_counts_orphan_rows_per_foreign_key(spark):
    rows_by_table = {
        IP_MAPPING.table: [("i", None, None)],
        URL_MAPPING.table: [("u", "a.example", day(1))],
        ADS.fact.table: [("i", "u", None), ("i", "lost", None), ("u", "lost", None)],
        MALWARE.fact.table: [("u", None), ("U", None)],
    }
    tables = {
        table: make_df(spark, table, rows) for table, rows in rows_by_table.items()
    }
    assert_rows_equal(
        orphan_keys(tables, BLOCKLISTS.facts),
        [
            (ADS.name, "hash_key_ip", "u", 1),
            (ADS.name, "hash_key_url", "lost", 2),
            (MALWARE.name, "hash_key_url", "U", 1),
        ],
    )
