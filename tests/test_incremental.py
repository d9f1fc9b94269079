"""Tests for watermarks, deltas and upserts."""

from __future__ import annotations

from itertools import permutations

import pytest

from feedmart.model import ADS
from feedmart.operators.incremental import (
    delete_matching,
    get_high_watermark,
    filter_since_watermark,
    upsert,
    upsert_latest,
    upsert_unique,
)
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    get_physical_plan,
    setting,
    collect_tuples,
)

KEY = ADS.lake.key


@pytest.fixture
def ads(spark):
    return lambda *rows: make_df(spark, ADS.lake, rows)


def test_high_watermark_is_max_timestamp_or_none(ads):
    assert get_high_watermark(
        ads(("", "a", day(2)), ("", "b", day(1)), ("", "c", None))
    ) == day(2)
    assert get_high_watermark(ads(("", "c", None))) is None
    assert get_high_watermark(ads()) is None


def test_watermark_filter_is_inclusive_and_excludes_null_timestamps(ads):
    df = ads(
        ("", "old", day(1)), ("", "at", day(2)), ("", "new", day(3)), ("", "none", None)
    )
    assert_rows_equal(
        filter_since_watermark(df, day(2)).select("url"), [("at",), ("new",)]
    )
    assert_rows_equal(
        filter_since_watermark(df, None).select("url"), [("old",), ("at",), ("new",)]
    )


def test_delete_requires_full_key_match_and_never_matches_nulls(ads):
    retained = [
        ("1", "b", None),
        ("2", "a", None),
        (None, "a", None),
        (None, "a", None),
    ]
    target = ads(("1", "a", None), *retained)
    batch = ads(("1", "a", day(1)), (None, "a", day(1)))
    assert_rows_equal(delete_matching(target, batch, KEY), retained)
    assert_rows_equal(delete_matching(target, batch, ["url"]), retained[:1])


def test_upsert_replaces_all_matched_rows_and_preserves_unmatched_duplicates(ads):
    target = ads(*[("", "a", day(1)), ("", "b", day(1))] * 2)
    batch = ads(*[("", "a", day(2)), ("", "c", day(2))] * 2)
    assert_rows_equal(
        upsert(target, batch, KEY),
        [("", "a", day(2)), ("", "b", day(1)), ("", "b", day(1)), ("", "c", day(2))],
    )


def test_upsert_unique_prefers_batch_even_with_null_value_or_older_timestamp(ads):
    target = ads(("1", "stored", day(9)), ("2", "kept", None))
    batch = ads(("1", None, day(2)), ("1", None, day(2)), ("3", "new", day(2)))
    assert_rows_equal(
        upsert_unique(target, batch, ["ip"]),
        [
            ("1", None, day(2), False),
            ("2", "kept", None, False),
            ("3", "new", day(2), False),
        ],
    )


def test_upsert_unique_flags_key_conflicts(ads):
    target = ads(*[("stored twice", "a", None), ("replaced", "a", None)] * 2)
    batch = ads(
        ("two values", "a", None), ("two values", "b", None), ("replaced", "b", None)
    )
    conflicts = upsert_unique(target, batch, ["ip"]).filter("clash").select("ip")
    assert_rows_equal(conflicts, [("stored twice",), ("two values",)])


def test_upsert_latest_is_idempotent_and_order_independent(ads):
    existing_rows = [
        ("", "a", day(2)),
        ("", "a", None),
        (None, "b", day(9)),
        (None, "b", day(9)),
    ]
    older_batch = (("", "a", day(1)), ("", "b", day(1)))
    newer_batch = (("", "b", day(3)),)
    for batches in set(permutations([older_batch, older_batch, newer_batch])):
        rows = existing_rows
        for batch in batches:
            rows = collect_tuples(upsert_latest(ads(*rows), ads(*batch), KEY))
        assert_rows_equal(
            ads(*rows), [("", "a", day(2)), ("", "b", day(3)), *existing_rows[2:]]
        )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize("copies", [2, 9], ids=["no hot key", "hot keys"])
def test_upsert_latest_preserves_nulls_and_unmatched_duplicates_at_any_scale(
    spark, ads, as_if_large, broadcast_limit, copies
):
    retained = [("", "old", day(1))] * copies + [
        ("", "old", None),
        *[(None, "a", day(9))] * copies,
    ]
    replaced = [("", "a", day(1))] * copies + [("", "a", day(5)), ("", "b", None)]
    incoming = [
        ("", "b", day(2)),
        ("", "new", None),
        (None, "a", day(3)),
        (None, None, None),
    ]
    batch = [*incoming * 2, ("", "a", day(2)), (None, "a", day(2))]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        merged = upsert_latest(ads(*retained, *replaced), ads(*batch), KEY)
        assert_rows_equal(merged, [*retained, *incoming, ("", "a", day(5))])
        assert_rows_equal(upsert_latest(ads(*retained), ads(), KEY), retained)
        assert_rows_equal(upsert_latest(ads(), ads(*incoming), KEY), incoming)


def test_upsert_latest_salts_hot_keys_instead_of_using_window(ads, as_if_large):
    plan = get_physical_plan(
        upsert_latest(ads(*[("", "a", day(1))] * 9), ads(("", "b", day(2))), KEY)
    )
    assert "_salt" in plan and "Window" not in plan
