"""Tests for the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest

from feedmart.functions.lines import ADBLOCK_RULE_PATTERN
from feedmart.jobs import discover_jobs
from feedmart.model import BLOCKLISTS, IP_MAPPING
from feedmart.operators.star import get_pending_delta, merge_pending_delta
from feedmart.reports import downloads, history, parsing
from feedmart.scratch import materialize_bucketed
from feedmart.session import JobPool
from feedmart.sources.dataset import read_tables
from tests.support import collect_multiset, day, get_physical_plan, setting


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        yield


@pytest.fixture
def tables(spark, sample_dir):
    return read_tables(spark, sample_dir, BLOCKLISTS.data_tables)


@pytest.mark.parametrize(
    "target", BLOCKLISTS.targets, ids=lambda target: target.table.name
)
def test_warehouse_load_pushes_down_watermark_and_avoids_join(tables, target):
    plan = get_physical_plan(merge_pending_delta(target, tables, day(8)))
    assert plan.count("GreaterThanOrEqual(etl_timestamp") == len(target.lakes)
    assert plan.count("Exchange") == 1 + target.is_repetitive
    assert "Join" not in plan and "Sort" not in plan


def test_mapping_load_prunes_unused_lake_columns(tables):
    plan = get_physical_plan(get_pending_delta(IP_MAPPING, tables))
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<ip:string,etl_timestamp:timestamp>"
    ]


def test_download_reports_prune_body_column(spark, sample_dir):
    for job in (downloads.manifest_problems, downloads.server_download_times):
        assert "body" not in get_physical_plan(job(spark, sample_dir))


def test_parse_feed_lines_parses_once_and_pushes_down_status_filter(spark, sample_dir):
    plan = get_physical_plan(parsing.parse_feed_lines(spark, sample_dir))
    assert plan.count(ADBLOCK_RULE_PATTERN) == 1
    assert "EqualTo(status,200)" in plan


def test_ranking_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(history.top_listed_hosts(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_large_top_n_uses_two_stage_ranking_with_same_result(spark, sample_dir):
    ranked_df = history.top_listed_hosts(spark, sample_dir, top=1000)
    assert re.search(r"hashpartitioning\(run_ts#\d+, _w", get_physical_plan(ranked_df))
    assert collect_multiset(ranked_df.filter("position <= 100")) == collect_multiset(
        history.top_listed_hosts(spark, sample_dir)
    )


def test_churn_partially_aggregates_listings_before_shuffle(spark, sample_dir):
    assert "partial_bit_or" in get_physical_plan(history.feed_churn(spark, sample_dir))


def test_join_does_not_shuffle_bucketed_table(spark, as_if_large):
    joined_df = spark.range(9).join(
        materialize_bucketed(spark.range(5), "id"), "id", "left_anti"
    )
    assert get_physical_plan(joined_df).count("Exchange") == 1
    assert joined_df.count() == 4


def test_reports_require_no_broadcast_cross_join_or_python_udf(spark, odd_dir):
    reports = [
        job
        for job in discover_jobs().values()
        if job.__module__.startswith("feedmart.reports")
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), JobPool(
        spark, 4
    ) as pool:
        plans = list(
            pool.map(lambda job: get_physical_plan(job(spark, odd_dir)), reports)
        )
    for job, plan in zip(reports, plans, strict=True):
        assert not re.search("Broadcast|Cartesian|EvalPython", plan), job.__name__
