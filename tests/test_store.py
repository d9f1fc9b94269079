"""Tests for atomic table publishing and the shared scratch folder."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from feedmart.model import ADS, MALWARE
from feedmart.operators.constraints import SchemaError
from feedmart.scratch import materialize, get_shared_folder
from feedmart.sources.dataset import flat_path, open_store, read_table
from feedmart.sources.store import Store
from feedmart.sources.versions import ConcurrentWriteError
from tests.support import day, populate_store, make_df, collect_tuples, write_data_dir

TABLE = MALWARE.lake


def hosts(spark, *urls):
    return make_df(spark, TABLE, [(url, day(1)) for url in urls])


def collect_sorted_urls(df):
    return sorted(url for (url,) in collect_tuples(df.select("url")))


def test_repeated_create_preserves_existing_rows(spark, store):
    store.create([TABLE])
    assert store.read(TABLE).schema == TABLE.struct
    assert store.read(TABLE).isEmpty()
    store.replace({TABLE: hosts(spark, "a")})
    store.create([TABLE])
    assert collect_sorted_urls(store.read(TABLE)) == ["a"]


def test_staged_version_is_invisible_until_published_and_readers_keep_snapshot(
    spark, store
):
    store.replace({TABLE: hosts(spark, "old")})
    staged_version = store.stage(TABLE, hosts(spark, "new"))
    snapshot_df = store.read(TABLE)
    store.publish(staged_version)
    assert collect_sorted_urls(snapshot_df) == ["old"]
    assert collect_sorted_urls(Store(spark, store.root).read(TABLE)) == ["new"]


def test_failed_write_publishes_no_tables(spark, store):
    populate_store(store, {TABLE: [("old", None)]})
    failing_df = (
        hosts(spark, "a")
        .repartition(2)
        .withColumn("ip", F.raise_error("no").cast("string"))
    )
    with pytest.raises(SparkRuntimeException):
        store.replace({TABLE: hosts(spark, "new"), ADS.lake: failing_df})
    assert collect_sorted_urls(store.read(TABLE)) == ["old"]
    assert store.read(ADS.lake).isEmpty()


def test_rejects_second_concurrent_writer(spark, store):
    first, second = (
        store.stage(TABLE, hosts(spark, url)) for url in ("first", "second")
    )
    store.publish(first)
    with pytest.raises(ConcurrentWriteError):
        store.publish(second)
    assert collect_sorted_urls(store.read(TABLE)) == ["first"]


def test_append_reuses_existing_files_until_compaction_threshold(
    spark, store, monkeypatch
):
    monkeypatch.setattr("feedmart.sources.store.MAX_APPENDS", 2)
    paths_per_version = []
    for url in "abc":
        store.append({TABLE: hosts(spark, url)})
        paths_per_version.append(store.folder(TABLE).published().paths)
    assert [len(paths) for paths in paths_per_version] == [1, 2, 1]
    assert paths_per_version[1][0] == paths_per_version[0][0]
    assert collect_sorted_urls(store.read(TABLE)) == ["a", "b", "c"]


def test_external_files_are_never_modified(spark, tmp_path):
    data_dir = write_data_dir(tmp_path / "data", {TABLE: [("given", None)]})
    original_contents = {path: path.read_bytes() for path in Path(data_dir).iterdir()}
    store = open_store(spark, data_dir, [TABLE], str(tmp_path / "store"))
    store.append({TABLE: hosts(spark, "more")})
    reopened_store = open_store(spark, data_dir, [TABLE], store.root)
    assert collect_sorted_urls(reopened_store.read(TABLE)) == ["given", "more"]
    assert {
        path: path.read_bytes() for path in Path(data_dir).iterdir()
    } == original_contents


def test_adopt_rejects_schema_mismatch(store, empty_dir):
    with pytest.raises(SchemaError, match="extra column ip"):
        store.adopt(TABLE, flat_path(empty_dir, ADS.lake))
    assert not store.has(TABLE)


def test_read_table_accepts_store_root_as_data_dir(spark, store):
    store.replace({TABLE: hosts(spark, "a")})
    assert collect_sorted_urls(read_table(spark, store.root, TABLE)) == ["a"]
    with pytest.raises(FileNotFoundError, match=ADS.lake.full_name):
        read_table(spark, store.root, ADS.lake)


def test_catalog_is_updated_on_every_publish(spark, tmp_path):
    store = Store(spark, str(tmp_path / "it's a store"), catalog_prefix="following_")
    store.create([TABLE])
    assert collect_sorted_urls(spark.table("following_datalake.malware")) == []
    store.replace({TABLE: hosts(spark, "a")})
    store.append({TABLE: hosts(spark, "b")})
    assert collect_sorted_urls(spark.table("following_datalake.malware")) == ["a", "b"]


def test_unused_versions_exclude_current_version_and_in_progress_writes(spark, store):
    store.replace({TABLE: hosts(spark, "old")})
    old_path = store.folder(TABLE).published().path
    store.replace({TABLE: hosts(spark, "current")})
    store.stage(TABLE, hosts(spark, "under way"))
    assert store.unused() == [
        old_path,
        f"{store.folder(TABLE).root}/_published/0000000001",
    ]
    assert store.files.exists(old_path)


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = materialize(hosts(spark, "a"))
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_sorted_urls(materialized_df) == ["a"]


def test_missing_shared_folder_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr("feedmart.scratch.SHARED_FOLDER_SETTING", "feedmart.unset")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        get_shared_folder(spark)
