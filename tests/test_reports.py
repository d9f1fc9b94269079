"""Tests for the most error-prone report logic, using hand-computed expected results."""

from __future__ import annotations

from feedmart.model import (
    ADS,
    FEED_LINES,
    LAKE,
    LAKE_AUDIT,
    LAKE_STAGE,
    MALWARE,
    ETL_TIMESTAMP_COLUMN,
    URL_MAPPING,
)
from feedmart.reports import history, parsing, runs
from feedmart.reports.downloads import compare_with_archive
from feedmart.reports.lookups import count_lookups_by_category
from tests.support import (
    make_archive_rows,
    assert_rows_equal,
    day,
    downloads,
    make_df,
    key,
)


def make_audit_df(spark, counts):
    rows = [
        (day(run), LAKE_STAGE, LAKE, ADS.name, "feed", count, None, None, None)
        for run, count in enumerate(counts, start=1)
    ]
    return make_df(spark, LAKE_AUDIT, rows)


def make_two_feed_history(spark):
    """Build an archive where feed one fails in run 2, is empty in run 4 and re-adds a host in run 5."""
    rows = [
        *make_archive_rows("one", 1, "ab"),
        *make_archive_rows("one", 2, "z", status=500),
        *make_archive_rows("one", 3, "aa"),
        *make_archive_rows("one", 4, [None]),
        *make_archive_rows("one", 5, "a"),
        *make_archive_rows("two", 3, "b"),
    ]
    return make_df(spark, FEED_LINES, rows)


def test_empty_download_closes_interval_but_failed_download_does_not(spark):
    assert_rows_equal(
        history.find_intervals(make_two_feed_history(spark)),
        [
            ("one", "a", day(1), day(4), 2),
            ("one", "a", day(5), None, 1),
            ("one", "b", day(1), day(3), 1),
            ("two", "b", day(3), None, 1),
        ],
    )


def test_intervals_span_any_number_of_snapshots(spark):
    rows = [
        row
        for run in range(200)
        for row in make_archive_rows("s", run, "#" if run == 130 else "a")
    ]
    assert_rows_equal(
        history.find_intervals(make_df(spark, FEED_LINES, rows)),
        [("s", "a", day(0), day(130), 130), ("s", "a", day(131), None, 69)],
    )


def test_churn_compares_with_last_successful_download(spark):
    assert_rows_equal(
        history.measure_churn(make_two_feed_history(spark)),
        [
            ("one", day(1), None, 2, 2, 0),
            ("one", day(3), day(1), 1, 0, 1),
            ("one", day(4), day(3), 0, 0, 1),
            ("one", day(5), day(4), 1, 1, 0),
            ("two", day(3), None, 1, 1, 0),
        ],
    )


def test_host_moving_between_feeds_does_not_change_merged_list(spark):
    assert_rows_equal(
        history.find_changes(make_two_feed_history(spark)),
        [
            (day(1), "a", "added", 1),
            (day(1), "b", "added", 1),
            (day(4), "a", "removed", 1),
            (day(5), "a", "added", 1),
        ],
    )


def test_as_of_listings_exclude_rows_landed_after_cutoff(spark):
    late_row = ("s", day(2), 200, 1, "late", day(4))
    lines_df = make_df(
        spark, FEED_LINES, [*make_archive_rows("s", 1, ["early"]), late_row]
    )
    assert_rows_equal(
        history.get_listings_as_of(lines_df, day(3)), [("early", 1, "s", day(1))]
    )
    assert_rows_equal(
        history.get_listings_as_of(lines_df, day(4)), [("late", 1, "s", day(2))]
    )


def test_volume_alerts_require_three_loads_and_more_than_twofold_change(spark):
    alerts_df = runs.find_volume_alerts(
        make_audit_df(spark, [1, 19, 0, None, 10, 20, 26, 7])
    )
    assert_rows_equal(
        alerts_df.select(ETL_TIMESTAMP_COLUMN, "baseline", "alert"),
        [(day(7), 12.5, "jump"), (day(8), 15.2, "drop")],
    )


def test_null_count_neither_ends_nor_extends_outage(spark):
    outages_df = runs.find_outages(make_audit_df(spark, [0, None, 0, 5, 0]))
    assert_rows_equal(
        outages_df.drop(*runs.FEED_KEY),
        [(day(1), day(3), 2, day(4)), (day(5), day(5), 1, None)],
    )


def test_flags_downloads_that_deviate_from_latest_snapshot(spark):
    hosts_by_source = {
        "emptied": "#",
        "shrunk": "a",
        "swollen": "abcdefghi",
        "replaced": "axyz",
        "ok": "ab",
    }
    feeds = [
        (ADS.name, source, 200, "\n".join(hosts))
        for source, hosts in hosts_by_source.items()
    ]
    feeds += [(ADS.name, "failed", 404, ""), (ADS.name, "new", 200, "a")]
    archive_rows = [
        row
        for source in (*hosts_by_source, "failed")
        for row in (
            *make_archive_rows(source, 1, "z"),
            *make_archive_rows(source, 2, "abcd"),
        )
    ]
    _, responses_df = downloads(spark, *feeds)
    findings_df = compare_with_archive(
        responses_df, make_df(spark, FEED_LINES, archive_rows), factor=2
    )
    assert_rows_equal(
        findings_df.select("source", "finding"),
        [(name, name) for name in hosts_by_source if name != "ok"],
    )


def test_flags_error_page_despite_successful_retry(spark):
    _, responses_df = downloads(
        spark, *((ADS.name, "s", 200, body) for body in ("# Oops", "a\nb"))
    )
    findings_df = compare_with_archive(
        responses_df, make_df(spark, FEED_LINES, make_archive_rows("s", 1, "ab")), 2
    )
    assert_rows_equal(findings_df, [(0, "s", 2, 0, 0, "emptied")])


def test_lookups_match_parent_domains_without_double_counting(spark):
    category_by_url = {
        "Ads.example.": ADS,
        "bad.ads.example": MALWARE,
        "example": MALWARE,
    }
    rows_by_table = {
        URL_MAPPING.table: [
            (key(url), url, None) for url in (*category_by_url, "unlisted.example")
        ],
        ADS.fact.table: [
            (key(""), key(url), None)
            for url in category_by_url
            if category_by_url[url] == ADS
        ],
        MALWARE.fact.table: [
            (key(url), None)
            for url in category_by_url
            if category_by_url[url] == MALWARE
        ],
    }
    hosts = [
        "ads.example",
        "x" * 300 + ".BAD.ads.example.",
        "roads.example",
        "unlisted.example",
    ]
    lookup_rows = [
        ("c", day(1 + n / 24), host) for n, host in enumerate([*hosts, None, hosts[1]])
    ]
    lookups_df = make_df(
        spark, "client STRING, time TIMESTAMP, host STRING", lookup_rows
    )
    counts_df = count_lookups_by_category(
        lookups_df, {t: make_df(spark, t, rows) for t, rows in rows_by_table.items()}
    )
    assert_rows_equal(counts_df, [("c", day(1).date(), 2, 1, 3, lookup_rows[1][1])])


def test_strict_parser_keeps_aliases_and_skips_non_blocking_lines(spark):
    hosts = "\N{BYTE ORDER MARK}# title\n::1 a b # c\nbare # note\nnot-an-address d"
    rules = " ||e^$image\n@@||f^\n! ||g^"
    _, responses_df = downloads(
        spark, (ADS.name, "hosts", 200, hosts), ("", "r.txt", 200, rules)
    )
    assert_rows_equal(
        parsing.parse_responses_strictly(responses_df).drop("source"),
        [("::1", "a"), ("::1", "b"), ("", "bare"), ("", "e")],
    )
