"""Tests for repair and cleanup jobs, each of which must be idempotent."""

from __future__ import annotations

from datetime import timedelta

from feedmart.model import ADS, BLOCKLISTS, FEED_LINES, MALWARE, ETL_TIMESTAMP_COLUMN
from feedmart.operators.constraints import orphan_keys
from feedmart.plans import maintenance, warehouse
from tests.support import (
    make_archive_rows,
    assert_rows_equal,
    day,
    populate_store,
    make_df,
    key,
)


def test_late_arriving_rows_are_backfilled_without_advancing_watermark(store):
    lake_rows = [
        ("late", day(1)),
        ("unstamped", None),
        ("pending", day(1)),
        ("pending", day(5)),
    ]
    populate_store(
        store, {MALWARE.lake: lake_rows, MALWARE.fact.table: [(key("stored"), day(5))]}
    )

    maintenance.add_late_rows(store)

    expected = [(key(url), day(5)) for url in ("stored", "late", "unstamped")]
    assert_rows_equal(store.read(MALWARE.fact.table), expected)
    assert all(df.isEmpty() for df in maintenance.add_late_rows(store).values())


def test_allowlisted_hosts_are_purged_regardless_of_ip(spark, store):
    retained = [("", "A.example"), ("", "b.example"), ("", None)]
    records = [*retained, ("", "a.example"), ("::", "a.example")]
    facts = [(key(ip), key(url), None) for ip, url in records]
    populate_store(
        store,
        {ADS.lake: [(*record, None) for record in records], ADS.fact.table: facts},
    )
    lines = [
        *make_archive_rows(
            "rules.txt", 1, ["@@||a.example^$image", " @@||b.example^", None]
        ),
        *make_archive_rows("hosts", 1, ["@@||b.example^"]),
        *make_archive_rows("failed.txt", 1, ["@@||b.example^"], status=206),
    ]

    for _ in range(2):
        maintenance.purge_hosts(
            store, maintenance.find_allowed_hosts(make_df(spark, FEED_LINES, lines))
        )
        assert_rows_equal(store.read(ADS.lake).drop(ETL_TIMESTAMP_COLUMN), retained)
        assert_rows_equal(store.read(ADS.fact.table), facts[: len(retained)])


def test_expiry_retains_mapping_rows_referenced_by_other_facts(store):
    expired_ts = day(1) - timedelta(microseconds=1)
    retained = [
        ("1", "live", day(31)),
        ("1", "at the limit", day(1)),
        ("1", "unstamped", None),
    ]
    expired = [
        ("1", "gone", expired_ts),
        ("2", "also malware", expired_ts),
        ("2", "also malware", None),
    ]
    populate_store(
        store, {ADS.lake: retained + expired, MALWARE.lake: [("also malware", day(1))]}
    )
    warehouse.load_targets(store, day(31))

    for _ in range(2):
        maintenance.purge_expired_entries(store)
        assert_rows_equal(store.read(ADS.lake), retained)
        assert_rows_equal(
            warehouse.read_warehouse_rows(store).select("value"),
            zip(["1", "live", "at the limit", "also malware", None, None, None]),
        )
    assert orphan_keys(store.read_all(BLOCKLISTS.warehouse), BLOCKLISTS.facts).isEmpty()
