"""Tests that approximate reports match exact results within their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from feedmart.model import ADS, FEED_LINES, LAKE_AUDIT
from feedmart.reports import overlap, runs, sketches
from feedmart.sources.dataset import read_table
from tests.support import (
    make_archive_rows,
    assert_rows_equal,
    day,
    downloads,
    make_df,
    query_cte,
    collect_tuples,
)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_sets_by_first_column(rows):
    groups = defaultdict(set)
    for key, value in rows:
        groups[key].add(value)
    return groups


def test_distinct_host_estimates_are_within_five_percent(spark, data_dir):
    listings = query_cte(
        data_dir, "archived_lines", "SELECT run_ts, host FROM listings"
    )
    hosts_by_run = group_sets_by_first_column(listings)
    cumulative_hosts = set()
    estimates = sorted(collect_tuples(sketches.approx_distinct_hosts(spark, data_dir)))

    assert [run_ts for run_ts, _, _ in estimates] == sorted(hosts_by_run)
    for run_ts, run_hosts, total_hosts in estimates:
        cumulative_hosts |= hosts_by_run[run_ts]
        assert run_hosts == pytest.approx(len(hosts_by_run[run_ts]), rel=0.05, abs=2)
        assert total_hosts == pytest.approx(len(cumulative_hosts), rel=0.05, abs=2)


def test_stored_sketches_update_incrementally(spark, store):
    for run_day, hosts in ((2, "bc"), (1, "ab"), (2, "cd")):
        sketches.extend_host_sketches(
            store, make_df(spark, FEED_LINES, make_archive_rows("s", run_day, hosts))
        )
    estimates_df = sketches.estimate_hosts(store.read(sketches.HOST_SKETCHES))
    assert_rows_equal(estimates_df, [(day(1), 2, 2), (day(2), 3, 4)])


def assert_heavy_domains(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        domain for domain, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for domain, estimate in estimates.items():
        assert exact_counts[domain] >= 0.004 * total
        assert estimate == pytest.approx(exact_counts[domain], abs=0.001 * total)


def test_finds_all_heavy_hitters_and_excludes_infrequent_domains(spark, data_dir):
    hosts = query_cte(data_dir, "archived_lines", "SELECT host FROM listings")
    exact_counts = Counter(".".join(host.split(".")[-2:]) for (host,) in hosts)
    assert_heavy_domains(
        dict(collect_tuples(sketches.approx_heavy_domains(spark, data_dir))),
        exact_counts,
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    domain = F.when(row_id % 200 == 0, "heavy").when(row_id % 260 == 1, "light")
    lines_df = spark.range(400_000, numPartitions=2).select(
        F.lit("hosts").alias("source"),
        F.lit(200).alias("status"),
        F.coalesce(domain, row_id.cast("string")).alias("line"),
    )
    estimates = dict(
        collect_tuples(
            sketches.find_heavy_domains(lines_df, share=0.005, tolerance=0.001)
        )
    )
    assert_heavy_domains(
        estimates, Counter(line for (line,) in collect_tuples(lines_df.select("line")))
    )


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    audit_rows = read_table(spark, data_dir, LAKE_AUDIT).toArrow().to_pylist()
    values = defaultdict(list)
    for row, metric in product(
        audit_rows, (runs.RECORD_COUNT_COLUMN, runs.DURATION_COLUMN)
    ):
        if (
            (row[runs.RECORD_COUNT_COLUMN] or 0) > 0
            and row[metric] is not None
            and math.isfinite(row[metric])
        ):
            values[row["table_name"], metric].append(row[metric])
    estimates = collect_tuples(runs.approx_load_quantiles(spark, data_dir))

    assert sorted(row[:3] for row in estimates) == [
        (*group_key, percentile)
        for group_key in sorted(values)
        for percentile in (50, 90, 99)
    ]
    for table_name, metric, percentile, estimate in estimates:
        group, quantile = values[table_name, metric], percentile / 100
        assert estimate in group
        assert (
            sum(value < estimate for value in group)
            <= (quantile + 0.005) * len(group) + 1
        )
        assert (
            sum(value <= estimate for value in group)
            >= (quantile - 0.005) * len(group) - 1
        )


def assert_mirrors(mirror_rows, host_sets):
    eligible_sources = sorted(
        source for source, hosts in host_sets.items() if len(hosts) >= 10
    )
    exact_jaccard = {
        (a, b): len(host_sets[a] & host_sets[b]) / len(host_sets[a] | host_sets[b])
        for a, b in combinations(eligible_sources, 2)
    }
    estimates = {(a, b): similarity for a, b, similarity in mirror_rows}
    similar_pairs = {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.8
    }

    assert len(estimates) == len(mirror_rows)
    assert len(similar_pairs - estimates.keys()) <= math.ceil(0.05 * len(similar_pairs))
    for pair, estimate in estimates.items():
        assert exact_jaccard[pair] >= 0.5
        assert estimate == pytest.approx(exact_jaccard[pair], abs=0.2)


def test_finds_mirrors_and_excludes_dissimilar_feeds(spark, data_dir):
    listings = query_cte(
        data_dir, "downloaded_lines", "SELECT source, host FROM listings"
    )
    mirror_rows = collect_tuples(overlap.approx_mirror_feeds(spark, data_dir))
    assert_mirrors(mirror_rows, group_sets_by_first_column(listings))


def test_finds_all_pairs_among_thousands_of_mirrors(spark):
    hosts = "\n".join("abcdefghijklmnopqrs")
    feeds = [(ADS.name, f"mirror{i}", 200, hosts) for i in range(2000)]
    _, responses_df = downloads(spark, *feeds, (ADS.name, "fork", 200, hosts + "\nt"))
    pairs_df = overlap.find_mirrors(responses_df, threshold=0.7, min_hosts=10)
    assert_rows_equal(
        pairs_df.groupBy("similarity").count(), [(1.0, 2000 * 1999 // 2), (0.95, 2000)]
    )


def test_finds_mirrors_when_feeds_exceed_sketch_capacity(spark):
    host_sets = {
        f"s{n:02}": set(map(str, range(250 * n, 250 * n + 10_000))) for n in range(20)
    }
    feeds = [
        (ADS.name, source, 200, "\n".join(sorted(hosts)))
        for source, hosts in host_sets.items()
    ]
    _, responses_df = downloads(spark, *feeds)
    assert_mirrors(
        collect_tuples(overlap.find_mirrors(responses_df, threshold=0.7, min_hosts=10)),
        host_sets,
    )
