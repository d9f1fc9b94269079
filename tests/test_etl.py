"""End-to-end ETL tests: timestamps, audit rows, strict mode, recovery and extensibility."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from feedmart.functions.hosts import last_labels
from feedmart.model import (
    ADS,
    BLOCKLISTS,
    FEED_LINES,
    FEED_MANIFEST,
    IP_MAPPING,
    LAKE_AUDIT,
    MALWARE,
    ORPHAN_KEYS,
    ETL_TIMESTAMP_COLUMN,
    ETL_TIMESTAMP_FIELD,
    URL_MAPPING,
    WAREHOUSE,
    WAREHOUSE_AUDIT,
    Field,
    RecordType,
    Table,
    Target,
)
from feedmart.operators.constraints import ConstraintError
from feedmart.operators.star import denormalize_facts
from feedmart.plans import etl, warehouse
from feedmart.plans.warehouse import OrphanPolicy
from feedmart.sources.store import Store
from tests.support import (
    make_archive_rows,
    assert_rows_equal,
    collect_multiset,
    day,
    downloads,
    populate_store,
    make_df,
    key,
    write_data_dir,
)

# Hosts in three runs of one feed, and the run whose ETL timestamp each host should end up with.
HISTORY = {1: "abb", 2: "bc", 3: "cd"}
LAKE_RUNS = {"a": 1, "b": 2, "c": 3, "d": 3}
WAREHOUSE_RUNS = {"a": 2, "b": 3, "c": 3, "d": 3}


@contextmanager
def crash(store, table, after=0):
    """Inject and expect a failure between staging and publishing ``table``.

    The first ``after`` writes to the table succeed.
    """
    original_stage, staged_tables = store.stage, []

    def failing_stage(staged_table, df):
        draft = original_stage(staged_table, df)
        staged_tables.append(staged_table)
        if staged_table == table and staged_tables.count(table) > after:
            raise InterruptedError
        return draft

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "stage", failing_stage)
        yield


def read_audit_counts(store):
    return store.read(LAKE_AUDIT).select(
        "source", "inserting_row_count", "res_row_count"
    )


def assert_history_loaded(store):
    assert_rows_equal(
        store.read(ADS.lake), [("", host, day(run)) for host, run in LAKE_RUNS.items()]
    )
    loaded = [(host, day(run)) for host, run in WAREHOUSE_RUNS.items()]
    assert_rows_equal(
        store.read(ADS.fact.table),
        [(key(""), key(host), run_ts) for host, run_ts in loaded],
    )
    assert_rows_equal(
        store.read(URL_MAPPING.table),
        [(key(host), host, run_ts) for host, run_ts in loaded],
    )
    assert_rows_equal(store.read(IP_MAPPING.table), [(key(""), None, day(3))])
    assert_rows_equal(
        read_audit_counts(store), [("hosts", 3, 2), ("hosts", 2, 3), ("hosts", 2, 4)]
    )
    assert store.read(WAREHOUSE_AUDIT).count() == 12
    assert store.read(ORPHAN_KEYS).isEmpty()


def test_delisted_host_is_retained_and_gets_one_more_warehouse_timestamp_update(
    spark, store
):
    for run in (1, 2, 3, 3):
        feeds = downloads(spark, (ADS.name, "hosts", 200, "\n".join(HISTORY[run])))
        etl.run(store, *feeds, day(run))
    assert_history_loaded(store)


def test_interrupted_replay_resumes_from_first_incomplete_run(spark, store):
    manifest = make_df(spark, FEED_MANIFEST, [(0, ADS.name, "hosts")])
    rows = [
        row
        for run, hosts in HISTORY.items()
        for row in make_archive_rows("hosts", run, hosts)
    ]
    lines = make_df(spark, FEED_LINES, rows + rows[:2])

    with crash(store, ADS.fact.table, after=1):
        etl.replay(store, manifest, lines)
    is_first_run = F.col(ETL_TIMESTAMP_COLUMN) == F.lit(day(1))
    first_run_audit = collect_multiset(store.read(WAREHOUSE_AUDIT).filter(is_first_run))
    etl.replay(Store(spark, store.root), manifest, lines)

    assert_history_loaded(store)
    assert (
        collect_multiset(store.read(WAREHOUSE_AUDIT).filter(is_first_run))
        == first_run_audit
    )
    with pytest.raises(ValueError, match="replay into a new store"):
        etl.replay(
            store,
            manifest,
            make_df(spark, FEED_LINES, make_archive_rows("hosts", 0, "z")),
        )


def test_fact_load_resumes_from_own_watermark_after_failure(spark, store):
    populate_store(store, {ADS.lake: [("::", "a", day(1))]})

    with crash(store, ADS.fact.table):
        warehouse.load_targets(store, day(2))
    assert store.read(ADS.fact.table).isEmpty()
    assert store.read(WAREHOUSE_AUDIT).count() == len(BLOCKLISTS.mappings)

    warehouse.load_targets(Store(spark, store.root), day(3))
    assert_rows_equal(store.read(URL_MAPPING.table), [(key("a"), "a", day(2))])
    assert_rows_equal(store.read(ADS.fact.table), [(key("::"), key("a"), day(3))])


@pytest.mark.parametrize(
    ("faulty", "message"),
    [
        ((ADS.name, "long", 200, "2001:db8:0:0:0:0:0:1234 a.example"), "too_long=1"),
        ((ADS.name, "silent", None, None), "unanswered=1"),
        (("spam", "stray", 200, "a.example"), "no known table"),
    ],
)
def test_strict_mode_fails_on_invalid_feed_and_leaves_table_unchanged(
    spark, store, faulty, message
):
    feeds = downloads(spark, (ADS.name, "sound", 200, "b.example"), faulty)
    with pytest.raises(ConstraintError, match=message):
        etl.run(store, *feeds, day(1), strict_feeds=True)
    assert store.read(ADS.lake).isEmpty()
    assert store.read(WAREHOUSE_AUDIT).isEmpty()


def test_table_with_duplicate_or_null_keys_is_not_published(store):
    existing_rows = [("twice", day(0))] * 2 + [(None, day(0))]
    populate_store(
        store, {MALWARE.fact.table: existing_rows, MALWARE.lake: [("a", day(1))]}
    )
    with pytest.raises(ConstraintError, match="2 keys are repeated or null"):
        warehouse.load_targets(store, day(1), [MALWARE.fact])
    assert_rows_equal(store.read(MALWARE.fact.table), existing_rows)


def test_refuse_policy_fails_on_orphan_keys_and_rebuild_removes_them(store):
    populate_store(
        store, {MALWARE.fact.table: [("lost", day(5))], MALWARE.lake: [("a", day(1))]}
    )

    with pytest.raises(ConstraintError, match="1 fact keys have no mapping"):
        warehouse.load_targets(store, day(6), orphans=OrphanPolicy.REFUSE)
    assert_rows_equal(
        store.read(ORPHAN_KEYS), [(MALWARE.name, "hash_key_url", "lost", 1)]
    )
    assert store.read(URL_MAPPING.table).isEmpty()

    warehouse.load_targets(store, day(6), orphans=OrphanPolicy.REFUSE, rebuild=True)
    assert_rows_equal(store.read(MALWARE.fact.table), [(key("a"), day(6))])


def test_record_type_and_warehouse_table_can_be_added_declaratively(spark, store):
    spam = RecordType("spam", (Field("url", limit=255, renamed="sender"),))
    domains = Target(
        Table(
            WAREHOUSE,
            "spam_domains",
            (Field("domain"), ETL_TIMESTAMP_FIELD),
            ("domain",),
        ),
        lakes=(spam.lake,),
        columns=("sender",),
        derive=lambda sender: [last_labels(F.col(sender), 2).alias("domain")],
    )
    model = BLOCKLISTS.with_record_type(spam).with_target(domains)
    senders = ["a.spam.example", "b.spam.example"]

    etl.run(
        store,
        *downloads(spark, ("spam", "list", 200, "\n".join(senders))),
        day(1),
        model,
    )

    assert store.read(spam.lake).columns == ["sender", ETL_TIMESTAMP_COLUMN]
    entries = denormalize_facts(store.read_all(model.warehouse), model)
    assert_rows_equal(
        entries.select("hash_key_sender", "sender"), [(key(s), s) for s in senders]
    )
    assert_rows_equal(store.read(domains.table), [("spam.example", day(1))])


@pytest.mark.parametrize("mapped_in", [day(1), day(9)])
def test_onboarding_record_type_maps_new_and_pending_rows(spark, store, mapped_in):
    mapped_row = (key("old"), "old", mapped_in)
    pending_row = ("waiting", mapped_in)
    populate_store(
        store, {URL_MAPPING.table: [mapped_row], MALWARE.lake: [pending_row]}
    )
    etl.onboard_record_type(
        store, etl.PHISHING, *downloads(spark, ("phishing", "list", 200, "new")), day(5)
    )
    assert_rows_equal(
        store.read(URL_MAPPING.table).select("url"), zip(["old", "waiting", "new"])
    )


def test_create_tables_does_not_overwrite_existing_rows(spark, tmp_path):
    location = str(tmp_path / "store")
    for url in ("first", "second"):
        data_dir = write_data_dir(tmp_path / url, {MALWARE.lake: [(url, None)]})
        etl.create_tables(spark, data_dir, location, catalog_prefix="created_")
    assert_rows_equal(spark.table("created_datalake.malware"), [("first", None)])
