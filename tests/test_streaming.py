"""Tests that streams produce the same tables regardless of row order, batching or duplicates."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from feedmart.model import (
    ADS,
    BLOCKLISTS,
    FEED_LINES,
    FEED_MANIFEST,
    MALWARE,
    REJECTED_RECORDS,
    ETL_TIMESTAMP_COLUMN,
)
from feedmart.plans import warehouse
from feedmart.sources.dataset import flat_path, open_store, read_table, stream_table
from feedmart.streaming import alerts, loads
from tests.support import (
    make_archive_rows,
    make_arrow_table,
    assert_rows_equal,
    day,
    executed_plans,
    make_df,
    key,
    setting,
    write_data_dir,
)


def append_input_file(data_dir, table, rows):
    """Atomically add a Parquet file to a table's folder."""
    folder = Path(flat_path(str(data_dir), table))
    folder.mkdir(parents=True, exist_ok=True)
    temp_file = folder / "_unfinished"
    pq.write_table(make_arrow_table(table, rows), temp_file)
    temp_file.rename(folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize("lines", [[None, "# nothing"], ["only.advertising.example"]])
def test_batch_without_matches_emits_no_alerts(spark, tmp_path, lines):
    rows_by_table = {
        FEED_MANIFEST: [(0, ADS.name, "hosts")],
        FEED_LINES: make_archive_rows("hosts", 1, lines),
    }
    assert alerts.stream_malvertising_alerts(
        spark, write_data_dir(tmp_path, rows_by_table)
    ).isEmpty()


def run_batch(spark, job):
    """Process a job's static input as a single micro-batch and return the executed plans."""
    with executed_plans(spark) as plans:
        job.handle(job.stream, 0)
    return plans


@pytest.fixture
def alert_plans(spark, store, tmp_path, as_if_large):
    """Provide a callable that runs a batch, checks its alert and returns the executed plans.

    The batch contains a hot key and a host listed as both ads and malware.
    """
    # The unparseable, redelivered and null-source lines are synthetic test data.
    lines = [
        *make_archive_rows("ads", 1, ["a", "a", None, *["hot"] * 9]),
        *make_archive_rows("threats", 1, ["a", "b"]) * 2,
        *make_archive_rows(None, 1, ["b"]),
    ]
    data_dir = write_data_dir(tmp_path / "data", {FEED_LINES: lines})
    manifest_df = make_df(
        spark, FEED_MANIFEST, [(0, ADS.name, "ads"), (1, MALWARE.name, "threats")]
    )
    job = alerts.build_malvertising_job(
        store, manifest_df, read_table(spark, data_dir, FEED_LINES)
    )

    def run():
        plans = run_batch(spark, job)
        assert_rows_equal(store.read(alerts.MALVERTISING), [("a", day(1), 1, 1)])
        return plans

    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        yield run


def filter_plans_by_scan_path(plans, path):
    """Return the plans that scan files under the given path."""
    return [plan for plan in plans if re.search(f"Location: .*{path}", plan.details)]


def test_alerts_detect_hot_keys_without_extra_scans(alert_plans):
    plans = alert_plans()
    assert len(filter_plans_by_scan_path(plans, "feed_lines.parquet")) == 1
    assert len(filter_plans_by_scan_path(plans, "matches/hour=")) == 1
    uncached_plans = [
        plan
        for plan in filter_plans_by_scan_path(plans, "sightings/hour=")
        if "InMemory" not in plan.tree
    ]
    assert not uncached_plans


def test_hot_host_is_salted_even_without_alert(spark, alert_plans):
    (hot_key_hash,) = spark.sql("SELECT xxhash64('hot')").first()
    assert any(str(hot_key_hash) in plan.details for plan in alert_plans())


def test_batch_is_scanned_for_hot_keys_when_aqe_skew_join_is_disabled(
    spark, alert_plans
):
    with setting(spark, "spark.sql.adaptive.skewJoin.enabled", "false"):
        assert len(filter_plans_by_scan_path(alert_plans(), "feed_lines.parquet")) == 2


def test_large_batch_reads_lines_once_and_upserts_lake_in_one_scan(
    spark, tmp_path, as_if_large
):
    rows_by_table = {
        FEED_LINES: make_archive_rows("hosts", 2, "ab"),
        MALWARE.lake: [("b", day(3)), ("c", None)],
    }
    data_dir = write_data_dir(tmp_path, rows_by_table)
    store = open_store(spark, data_dir, BLOCKLISTS.lakes)
    manifest_df = make_df(spark, FEED_MANIFEST, [(0, MALWARE.name, "hosts")])
    job = loads.build_lake_upsert_job(
        store, manifest_df, read_table(spark, data_dir, FEED_LINES)
    )
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plans = run_batch(spark, job)

    assert_rows_equal(
        store.read(MALWARE.lake), [("a", day(2)), ("b", day(3)), ("c", None)]
    )
    sample_plan, merge_plan = filter_plans_by_scan_path(plans, "lake_malware.parquet")
    assert "Sample" in sample_plan.tree and "Window" in merge_plan.tree
    assert "LeftSemi" not in merge_plan.tree and "LeftAnti" not in merge_plan.tree
    assert all(
        "InMemory" in plan.details
        for plan in filter_plans_by_scan_path(plans, "feed_lines.parquet")
    )


def test_running_stream_ingests_new_files_and_quarantines_rejected_records(
    spark, store, tmp_path
):
    data_dir = str(tmp_path / "data")
    append_input_file(data_dir, FEED_LINES, make_archive_rows("hosts", 2, ["a"]))
    manifest_df = make_df(spark, FEED_MANIFEST, [(0, MALWARE.name, "hosts")])
    job = loads.build_lake_upsert_job(
        store, manifest_df, stream_table(spark, data_dir, FEED_LINES)
    )

    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_input_file(
            data_dir, FEED_LINES, make_archive_rows("hosts", 1, ["a", "b", "x" * 256])
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert_rows_equal(store.read(MALWARE.lake), [("a", day(2)), ("b", day(1))])
    assert_rows_equal(
        store.read(REJECTED_RECORDS).select(ETL_TIMESTAMP_COLUMN, "source"),
        [(day(1), "hosts")],
    )
