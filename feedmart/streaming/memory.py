"""Streaming state persisted across micro-batches.

Rows are accepted however late they arrive, so no watermark could evict Spark's built-in state and
executors would have to retain it indefinitely. Rows are instead stored in Parquet, partitioned by
hour, and each micro-batch reads only the partitions it needs.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from feedmart.functions.columns import floor_div
from feedmart.functions.measures import MICROS_PER_HOUR, micros_to_datetime
from feedmart.model import BIGINT, Table
from feedmart.operators.frames import cached, create_local_df
from feedmart.operators.shares import rebalance_partitions
from feedmart.operators.skew import skew_join
from feedmart.streaming.tables import LiveTables

# Each hour's rows are hashed into this many buckets, each of which Spark can split further.
BUCKETS_PER_HOUR = 16


class BatchSummary(NamedTuple):
    """The partitions a batch wrote (UTC hours since the epoch) and its min and max timestamps.

    ``is_alone`` is true if nothing had been written to the log before this batch.
    """

    batch_id: int
    hours: list[int]
    first: datetime | None
    last: datetime | None
    is_alone: bool

    @property
    def is_new(self) -> Column:
        """True for the rows written by this batch."""
        return F.col("batch") == self.batch_id


class HourlyPartitionedLog:
    """Append-only log of ``table`` rows, tagged by ``batch`` and partitioned by ``time_column`` hour.

    A retried batch appends its rows again, so readers must tolerate exact duplicates.
    """

    def __init__(self, tables: LiveTables, table: Table, time_column: str):
        self._store = tables.store
        self._table = table
        self._time = time_column
        self._folder = f"{tables.folder}/{table.name}"

    def append(self, df: DataFrame, batch_id: int) -> BatchSummary:
        """Append a batch to the log, rebalancing first because each write task sorts its rows."""
        observation = Observation()
        micros = F.unix_micros(self._time)
        tagged_df = df.select(
            *self._table.columns,
            F.lit(batch_id).cast("long").alias("batch"),
            floor_div(micros, MICROS_PER_HOUR).alias("hour"),
        )
        bucket = F.pmod(F.xxhash64(*self._table.columns), F.lit(BUCKETS_PER_HOUR))
        observed_df = rebalance_partitions(tagged_df, "hour", bucket).observe(
            observation,
            F.to_json(F.collect_set("hour")).alias("hours"),
            F.min(micros).alias("first"),
            F.max(micros).alias("last"),
        )
        is_first_write = not self._store.files.exists(self._folder)
        observed_df.write.mode("append").partitionBy("hour").parquet(self._folder)
        hours_json, min_micros, max_micros = (
            observation.get[name] for name in ("hours", "first", "last")
        )
        return BatchSummary(
            batch_id,
            json.loads(hours_json),
            micros_to_datetime(min_micros),
            micros_to_datetime(max_micros),
            is_first_write,
        )

    def around(self, batch_summary: BatchSummary, max_gap: timedelta) -> DataFrame:
        """Return a superset of the rows within ``max_gap`` of the batch, which must be non-empty."""
        gap_hours = math.ceil(max_gap / timedelta(hours=1))
        offsets = range(-gap_hours, gap_hours + 1)
        df = self._read(
            hour + offset for hour in batch_summary.hours for offset in offsets
        )
        return df.filter(
            F.col(self._time).between(
                batch_summary.first - max_gap, batch_summary.last + max_gap
            )
        )

    @contextmanager
    def groups_of(
        self, batch_summary: BatchSummary, key_columns: Sequence[str]
    ) -> Iterator[DataFrame]:
        """Yield all rows whose key occurs in the batch. The key must include the time column."""
        df = self._read(batch_summary.hours)
        if batch_summary.is_alone:
            yield df.dropna(subset=list(key_columns))
        else:
            with cached(
                df.filter(batch_summary.is_new).select(*key_columns).distinct()
            ) as batch_keys:
                yield skew_join(df, batch_keys, key_columns, "left_semi")

    def _read(self, hours: Iterable[int]) -> DataFrame:
        spark = self._store.spark
        schema = self._table.struct.add("batch", BIGINT)
        partition_paths = (f"{self._folder}/hour={hour}" for hour in sorted(set(hours)))
        existing_paths = [
            path for path in partition_paths if self._store.files.exists(path)
        ]
        if not existing_paths:
            return create_local_df(spark, [], schema)
        return spark.read.schema(schema).parquet(*existing_paths)
