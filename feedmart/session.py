"""Spark session configuration and a thread pool for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

# Performance tuning for large runs; results never depend on these settings.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no min/max statistics, so watermark filters could not skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets AQE detect skewed partitions even when a shuffle has thousands of partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A run has more distinct stages than the default cache holds, and replays repeat them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state is never evicted, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing each column expression's Python call site makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("feedmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config overrides, without affecting work on other threads."""
    new_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if new_session.conf.isModifiable(name):
            new_session.conf.set(name, value)
    return new_session


class JobPool(ThreadPoolExecutor):
    """Thread pool for independent Spark actions, so small tables do not leave the cluster idle.

    The actions inherit the caller's job group and tags, and are cancelled along with them.
    """

    def __init__(self, spark: SparkSession, threads: int = 16):
        super().__init__(max_workers=threads, thread_name_prefix="feedmart")
        self._spark = spark

    def submit(self, action: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )
