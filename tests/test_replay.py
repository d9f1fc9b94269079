"""Tests that replay partitions the archive by run without buffering it in a task."""

from __future__ import annotations

import pytest

from feedmart.jobs import get_duckdb_sql
from feedmart.model import (
    ADS,
    FEED_LINES,
    FEED_MANIFEST,
    LAKE_AUDIT,
    MALWARE,
    REJECTED_RECORDS,
)
from feedmart.plans import etl
from feedmart.sources.store import Store
from tests.support import (
    make_archive_rows,
    assert_rows_equal,
    assert_tables_equal,
    executed_plans,
    run_sql,
    write_data_dir,
)

MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# The unparseable, blank, oversized and redelivered lines are synthetic test data.
ARCHIVE = {
    FEED_MANIFEST: [
        (0, ADS.name, "both"),
        (1, MALWARE.name, "both"),
        (2, ADS.name, "both"),
    ],
    FEED_LINES: [
        *make_archive_rows("both", 1, ["a", "b", "b", None, "", "x" * 256]) * 2,
        *make_archive_rows("both", 2, ["b", "0.0.0.0 c"]),
        *make_archive_rows("unlisted", 2, ["d"]),
        *make_archive_rows(None, 2, ["e"]),
    ],
}


@pytest.fixture
def filing_plan(spark, tmp_path):
    """Provide a callable that replays the archive, checks the tables and returns the partitioned write plan."""

    def replay():
        data_dir = write_data_dir(tmp_path, ARCHIVE)
        store = Store(spark, str(tmp_path / "store"))
        with executed_plans(spark) as plans:
            result_df = etl.replay_archived_runs(spark, data_dir, store.root)
        assert_tables_equal(
            result_df.toArrow(),
            run_sql(get_duckdb_sql(etl.replay_archived_runs), data_dir),
        )
        assert store.read(REJECTED_RECORDS).count() == 2
        assert_rows_equal(
            store.read(LAKE_AUDIT).select("inserting_row_count"), [(3,), (2,)] * 2
        )
        (plan,) = (plan for plan in plans if "line:string" in plan.details)
        return plan

    return replay


def test_replay_routes_and_partitions_archive_without_sort(
    spark, as_if_large, filing_plan
):
    original_max_writers = spark.conf.get(MAX_FILE_WRITERS_CONF)
    plan = filing_plan()
    assert "ShuffledHashJoin" in plan.tree and "Sort" not in plan.tree
    assert "REBALANCE" not in plan.details
    assert spark.conf.get(MAX_FILE_WRITERS_CONF) == original_max_writers


def test_replay_rebalances_when_runs_exceed_max_open_files(monkeypatch, filing_plan):
    monkeypatch.setattr("feedmart.scratch.MAX_OPEN_FILES", 1)
    monkeypatch.setattr("feedmart.plans.etl.MAX_OPEN_FILES", 1)
    assert "REBALANCE" in filing_plan().details
