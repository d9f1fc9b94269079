"""Tests that hash keys are packed into a compact form and unpacked losslessly."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedmart.functions.keys import pack_key, unpack_key
from feedmart.model import ADS, BLOCKLISTS, URL_MAPPING
from feedmart.operators import star
from feedmart.operators.incremental import restamp
from feedmart.plans import warehouse
from tests.support import (
    assert_rows_equal,
    day,
    populate_store,
    make_df,
    key,
    collect_tuples,
)


def test_key_packing_round_trips_arbitrary_strings(spark):
    # All but the first three are synthetic malformed keys.
    keys = [
        key("a"),
        key("b"),
        key(""),
        key("a").upper(),
        f"{key('a')}\n",
        "é" * 8,
        "",
        None,
    ]
    rows = [(hash_key, url) for hash_key in keys for url in ("a", None)]
    df = make_df(spark, "hash_key string, url string", rows)
    for value_column in (None, "url"):
        packed = df.withColumn("hash_key", pack_key(F.col("hash_key"), value_column))
        assert_rows_equal(
            packed.withColumn("hash_key", unpack_key(F.col("hash_key"), value_column)),
            rows,
        )


def test_load_merges_facts_on_16_byte_keys_and_mappings_on_value_only(
    store, monkeypatch
):
    key_sizes = []

    def restamp_spy(existing, batch):
        key_sizes.append(
            collect_tuples(
                existing.union(batch).select(F.octet_length(existing.columns[0]))
            )
        )
        return restamp(existing, batch)

    monkeypatch.setattr(star, "restamp", restamp_spy)
    populate_store(
        store,
        {ADS.lake: [("", "a", day(2))], URL_MAPPING.table: [(key("b"), "b", day(1))]},
    )
    for target in (ADS.fact, URL_MAPPING):
        star.merge_pending_delta(target, store.read_all(BLOCKLISTS.data_tables), day(3))
    assert key_sizes == [[(16,)], [(0,), (0,)]]


def test_load_preserves_externally_generated_keys_and_replaces_stale_value(store):
    external_rows = [("7", "a", day(1)), (key("b"), "c", day(1))]
    stale_row = (key("a"), "old", day(1))
    populate_store(
        store,
        {ADS.lake: [("", "a", day(2))], URL_MAPPING.table: [*external_rows, stale_row]},
    )
    warehouse.load_targets(store, day(3), [URL_MAPPING])
    assert_rows_equal(
        store.read(URL_MAPPING.table), [*external_rows, (key("a"), "a", day(3))]
    )
