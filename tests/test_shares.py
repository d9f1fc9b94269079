"""Tests that no task sorts or aggregates its entire input partition of archived lines."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from feedmart.model import FEED_LINES
from feedmart.operators import shares
from feedmart.reports import history
from tests.support import (
    make_archive_rows,
    assert_rows_equal,
    day,
    make_df,
    get_physical_plan,
)

BUCKETED_MERGE_PLAN_PATTERN = (
    r"(?s)Exchange hashpartitioning\(source#\d+, host.*partial_bit_or.*REBALANCE"
)


def make_moved_host_history(spark):
    """Build an archive where a host moves to a much later line in run 2 and is removed in run 3."""
    moved_row = ("hosts", day(2), 200, 1_000_000, "a", day(2))
    return make_df(
        spark,
        FEED_LINES,
        [
            *make_archive_rows("hosts", 1, "a"),
            moved_row,
            *make_archive_rows("hosts", 3, "#"),
        ],
    )


def test_churn_aggregates_listings_in_balanced_partitions(spark):
    churn_df = history.measure_churn(make_moved_host_history(spark))
    assert re.search(BUCKETED_MERGE_PLAN_PATTERN, get_physical_plan(churn_df))
    assert_rows_equal(
        churn_df.select("hosts", "added", "removed"), [(1, 1, 0), (1, 0, 0), (0, 0, 1)]
    )


def test_intervals_merge_within_and_across_balanced_partitions(spark, monkeypatch):
    monkeypatch.setattr(history, "measured", lambda df: df)
    intervals_df = history.find_intervals(make_moved_host_history(spark))
    assert re.search(BUCKETED_MERGE_PLAN_PATTERN, get_physical_plan(intervals_df))
    assert_rows_equal(intervals_df, [("hosts", "a", day(1), day(3), 2)])


@pytest.mark.parametrize(
    ("report", "columns", "expected"),
    [
        (
            history.find_intervals,
            ["valid_from", "valid_to", "snapshots"],
            [(day(1), day(3), 2)],
        ),
        (
            history.measure_churn,
            ["hosts", "added", "removed"],
            [(1, 1, 0), (1, 0, 0), (0, 0, 1)],
        ),
        (
            history.find_changes,
            ["run_ts", "change"],
            [(day(1), "added"), (day(3), "removed")],
        ),
    ],
)
def test_listings_join_snapshots_with_shuffled_hash_join(
    spark, as_if_large, monkeypatch, report, columns, expected
):
    monkeypatch.setattr(history, "measured", lambda df: df)
    report_df = report(make_moved_host_history(spark))
    plan = get_physical_plan(report_df)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert_rows_equal(report_df.select(columns), expected)


def test_falls_back_to_sort_merge_join_when_snapshots_exceed_hash_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(shares, "MAX_HASHED_ROWS", 0)
    intervals_df = history.find_intervals(make_moved_host_history(spark))
    assert "SortMergeJoin" in get_physical_plan(intervals_df)
    assert_rows_equal(intervals_df, [("hosts", "a", day(1), day(3), 2)])


@pytest.mark.parametrize("size", [100, 1000])
def test_intervals_per_partition_stay_bounded_as_feed_grows(spark, monkeypatch, size):
    monkeypatch.setattr(shares, "ROWS_PER_SORT", 50)
    hosts = [f"host{i}" for i in range(size)]
    lines_df = make_df(
        spark,
        FEED_LINES,
        [*make_archive_rows("hosts", 1, hosts), *make_archive_rows("hosts", 2, "#")],
    )
    intervals_df = history.find_intervals(lines_df)
    partition_counts_df = intervals_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 50
    assert_rows_equal(
        intervals_df, [("hosts", host, day(1), day(2), 1) for host in hosts]
    )
