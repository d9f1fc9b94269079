"""Check that every job with an exact expected result matches its reference SQL."""

from __future__ import annotations

from contextlib import nullcontext

import pytest

from feedmart.jobs import discover_jobs, get_duckdb_sql
from feedmart.plans.audit import TIMING_COLUMNS
from feedmart.session import JobPool
from tests.support import assert_tables_equal, large_data_paths, run_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_duckdb_sql(job)}
# Timings are measured at runtime, so the reference SQL cannot reproduce them.
MEASURED_COLUMNS = {*TIMING_COLUMNS, "load_min", "table_min"}

# These jobs have no exact expected result. Their own tests check bounds, round trips or accuracy.
JOBS_TESTED_ELSEWHERE = {
    "approx_distinct_hosts",
    "approx_heavy_domains",
    "approx_load_quantiles",
    "approx_mirror_feeds",
    "archive_downloads",
    "blocklist_membership_filter",
    "delisting_predictor",
    "feed_volume_forecast",
    "malware_host_classifier",
    "malware_name_families",
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def results(request, spark):
    """Return the data directory and a future for each selected job.

    Jobs run concurrently because small jobs spend most of their time waiting.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_job_gives_the_rows_of_its_sql
        and item.callspec.params["results"] == request.param
    ]
    execution_context = (
        large_data_paths(spark) if request.param == "odd_dir" else nullcontext()
    )

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    with execution_context, JobPool(spark, threads=4) as pool:
        return data_dir, {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS)
def test_job_gives_the_rows_of_its_sql(results, name):
    data_dir, futures = results
    actual = futures[name].result()
    expected = run_sql(get_duckdb_sql(JOBS[name]), data_dir)
    timing_cols = MEASURED_COLUMNS.intersection(actual.column_names).difference(
        expected.column_names
    )
    assert_tables_equal(actual.drop_columns(list(timing_cols)), expected)
