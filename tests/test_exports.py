"""Tests for resolver exports and the download archive."""

from __future__ import annotations

from ipaddress import IPv4Address, collapse_addresses
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from feedmart.model import FEED_RESPONSES, MALWARE
from feedmart.operators.bloom import build_filter, probe_filter
from feedmart.operators.records import is_http_ok
from feedmart.plans import archive, exports
from feedmart.scratch import materialize
from feedmart.sources.dataset import read_table
from feedmart.sources.versions import VersionedFolder
from tests.support import (
    assert_rows_equal,
    day,
    setting,
    query_cte,
    collect_tuples,
    write_data_dir,
)


def list_published_files(spark, location):
    published_dir = Path(
        VersionedFolder(spark, location).published().path.removeprefix("file:")
    )
    return sorted(published_dir.glob("part-*"))


def live(data_dir, urls):
    return write_data_dir(data_dir, {MALWARE.lake: [(url, day(1)) for url in urls]})


def test_hosts_export_is_sorted_across_part_files_and_replaces_previous_export(
    spark, tmp_path
):
    location = str(tmp_path / "export")
    hosts = [f"h{i}.example" for i in range(500)]
    exports.export_hosts_file(
        spark, live(tmp_path / "before", ["earlier.example"]), location
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        data_dir = live(tmp_path / "now", [*hosts, "H1.example.", "localhost"])
        numbered_lines = exports.export_hosts_file(spark, data_dir, location)

    expected_lines = [f"0.0.0.0 {host}" for host in sorted(hosts)]
    files = list_published_files(spark, location)
    assert len(files) > 1
    assert (
        "".join(file.read_text() for file in files) == "\n".join(expected_lines) + "\n"
    )
    assert_rows_equal(numbered_lines, enumerate(expected_lines, start=1))


def test_rules_cover_subdomains_at_any_depth_but_not_partial_label_matches(
    spark, tmp_path
):
    location = str(tmp_path / "export")
    data_dir = live(
        tmp_path / "data", ["a.test", "b.a.test", "x.y.b.a.test", "ba.test"]
    )
    rules = exports.export_minimal_rules(spark, data_dir, location)
    assert_rows_equal(rules, [("||a.test^", 2), ("||ba.test^", 0)])
    text = "".join(file.read_text() for file in list_published_files(spark, location))
    assert sorted(text.splitlines()) == ["||a.test^", "||ba.test^"]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    probe_results = collect_tuples(exports.blocklist_membership_filter(spark, data_dir))
    members = {
        url
        for (url,) in query_cte(data_dir, "stored_lake", "SELECT url FROM stored_lake")
    }
    hosts = query_cte(data_dir, "archived_lines", "SELECT DISTINCT host FROM listings")

    assert sorted(host for host, _ in probe_results) == sorted(
        host for (host,) in hosts
    )
    assert all(matched for host, matched in probe_results if host in members)
    non_member_results = [
        matched for host, matched in probe_results if host not in members
    ]
    assert sum(non_member_results) <= 0.02 * len(non_member_results) + 5


def test_sharded_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    values = spark.range(200_000).select(
        "id", F.col("id").cast("string").alias("value")
    )
    is_member = F.col("id") < 100_000
    shards = materialize(build_filter(values.filter(is_member), "value"))
    probe_results = probe_filter(shards, values, "value", "passed")

    match_counts = dict(
        collect_tuples(probe_results.groupBy(is_member).agg(F.count_if("passed")))
    )
    assert match_counts[True] == 100_000
    assert match_counts[False] < 1000
    assert shards.count() > 1
    assert shards.agg(F.sum(F.size("bits")) * 8).first()[0] < 2.2 * 100_000


def test_firewall_export_uses_minimal_cidr_blocks_and_replaces_previous_export(
    spark, tmp_path
):
    rng = Random(0)
    location = str(tmp_path / "export")
    ip_ints = {0, 2**32 - 1, *range(2**24 - 3, 2**24 + 2**16 + 300)}
    ip_ints |= {2**31 + rng.randrange(2000) for _ in range(6000)}
    addresses = [IPv4Address(ip_int) for ip_int in ip_ints]
    exports.export_firewall_ranges(
        spark, live(tmp_path / "before", ["192.0.2.1"]), location
    )

    data_dir = live(
        tmp_path / "data", [*map(str, addresses), "9.9.9.09", "9.9.9.256", "9.9.9.9\n"]
    )
    cidr_blocks = exports.export_firewall_ranges(spark, data_dir, location)

    expected = list(collapse_addresses(addresses))
    assert_rows_equal(
        cidr_blocks,
        [(str(b), int(b[0]), b.num_addresses, b.num_addresses) for b in expected],
    )
    text = "".join(file.read_text() for file in list_published_files(spark, location))
    assert text.split() == list(map(str, expected))


def test_archived_lines_reconstruct_response_bodies(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("feedmart.operators.records.PIECE_LENGTH", 40)
    responses = read_table(spark, sample_dir, FEED_RESPONSES).filter(is_http_ok())
    bodies = sorted(collect_tuples(responses.select("source", "response_id", "body")))
    lines = archive.archive_downloads(spark, sample_dir).filter(is_http_ok())
    assert collect_tuples(
        lines.orderBy("source", "line_no").select("source", "line")
    ) == [
        (source, line)
        for source, _, body in bodies
        for line in ([None] if body is None else body.split("\n"))
    ]
