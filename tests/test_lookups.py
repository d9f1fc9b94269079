"""Tests for materialization and shuffle behavior when categorizing a DNS lookup log."""

from __future__ import annotations

from feedmart.model import ADS, MALWARE, URL_MAPPING
from feedmart.reports import lookups
from feedmart.scratch import materialize
from tests.support import assert_rows_equal, day, make_df, key, get_physical_plan


def test_log_is_not_materialized_and_skewed_host_is_salted(
    spark, as_if_large, monkeypatch
):
    materialized_columns = set()

    def materialize_spy(df):
        materialized_columns.update(df.columns)
        return materialize(df)

    monkeypatch.setattr(lookups, "materialize", materialize_spy)
    rows_by_table = {
        URL_MAPPING.table: [(key("bad.test"), "bad.test", day(1))],
        MALWARE.fact.table: [(key("bad.test"), day(1))],
        ADS.fact.table: [],
    }
    log_rows = [
        ("c", day(1), host)
        for host in ["www.bad.test"] * 9 + [None] * 5 + ["good.test"]
    ]
    log = make_df(spark, "client string, time timestamp, host string", log_rows)
    tables = {
        table: make_df(spark, table, rows) for table, rows in rows_by_table.items()
    }
    lookup_counts = lookups.count_lookups_by_category(log, tables)
    assert "client" not in materialized_columns
    assert "_salt" in get_physical_plan(lookup_counts)
    assert_rows_equal(lookup_counts, [("c", day(1).date(), 9, 0, 6, day(1))])
