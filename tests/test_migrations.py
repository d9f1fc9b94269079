"""Tests for selecting the archived line that a migration backfills a record from."""

from __future__ import annotations

from feedmart.model import ADS, FEED_LINES, FEED_MANIFEST
from feedmart.plans.migrations import MIGRATIONS, _compute_backfill_values
from tests.support import (
    make_archive_rows,
    assert_rows_equal,
    make_df,
    get_physical_plan,
)


def test_backfill_deduplicates_before_sorting_and_uses_latest_line(spark):
    early_line, late_line = "0.0.0.0 a # early", "0.0.0.0 a # late"
    lines = [
        *make_archive_rows("hosts", 1, [late_line, "", early_line]),
        *make_archive_rows("hosts", 2, [early_line, late_line]) * 2,
    ]
    manifest = make_df(spark, FEED_MANIFEST, [(0, ADS.name, "hosts")])
    backfill_values = _compute_backfill_values(
        manifest, make_df(spark, FEED_LINES, lines), MIGRATIONS
    )
    plan_before_sort = get_physical_plan(backfill_values).rpartition("Sort")[2]
    assert (
        "HashAggregate(keys=[source" in plan_before_sort
        and "REBALANCE" in plan_before_sort
    )
    assert_rows_equal(
        backfill_values.select("url", "values.*"), [("a", "hosts", "late")]
    )
