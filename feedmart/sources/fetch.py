"""Download feeds on the executors."""

from __future__ import annotations

import math
import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from feedmart.model import FEED_MANIFEST, FEED_RESPONSES
from feedmart.operators.records import HTTP_OK
from feedmart.sources.store import Store
from feedmart.sources.transfers import decode_transfer

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate cap per task, because a retried task downloads all of its feeds again.
FEEDS_PER_TASK = 2000
TIMEOUT_SECONDS = 60
REQUEST_HEADERS = {"User-Agent": "feedmart", "Accept-Encoding": "gzip, deflate"}
TRANSIENT_STATUSES = (None, 429, 500, 502, 503, 504)

Transport = Callable[[str], tuple[int | None, str | None]]


def http_get(source: str) -> tuple[int, str | None]:
    """Request an ``http``, ``https`` or ``file`` URL and return its status and decoded body."""
    request = Request(source, headers=REQUEST_HEADERS)
    try:
        with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            headers = response.headers
            content = response.read()
            text = decode_transfer(
                content, headers["Content-Type"], headers["Content-Encoding"]
            )
            if text is None:
                raise OSError(f"the transfer from {source} is broken")
            return response.status or HTTP_OK, text
    except HTTPError as error:
        error.close()
        return error.code, None


@dataclass(frozen=True)
class Fetcher:
    """Feed downloader with configurable transport, retries and concurrency.

    ``transport`` takes a URL and returns the status and body, or raises ``OSError``. Each task
    keeps ``connections`` requests in flight and holds at most that many bodies in memory.
    """

    transport: Transport = http_get
    attempts: int = 3
    pause_seconds: float = 3.0
    connections: int = 16

    def download(self, source: str) -> dict:
        """Fetch a feed with retries and return the last result. No response gives a null status."""
        for attempt in range(self.attempts):
            time.sleep(attempt * self.pause_seconds)
            started_at = datetime.now(UTC)
            try:
                status, body = self.transport(source)
            except (OSError, HTTPException, ValueError):
                status, body = None, None
            if status not in TRANSIENT_STATUSES:
                break
        return {
            "status": status,
            "body": (body or "") if status == HTTP_OK else None,
            "started_at": started_at,
            "finished_at": None if status is None else datetime.now(UTC),
        }

    def download_batches(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Download each row's ``source`` and add the response fields to the row."""
        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                for offset in range(0, len(batch), self.connections):
                    feeds = batch.slice(offset, self.connections).to_pylist()
                    rows = pool.map(
                        lambda feed: feed | self.download(feed["source"]), feeds
                    )
                    yield pa.RecordBatch.from_pylist(list(rows), schema)


def fetch(manifest_df: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Return one response per distinct source. Every action on the result repeats the downloads."""
    schema = FEED_RESPONSES.struct
    parallelism = manifest_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(manifest_df.count() / FEEDS_PER_TASK))
    return (
        manifest_df.groupBy("source")
        .agg(F.min("source_pos").alias("response_id"))
        .repartition(num_partitions, "response_id")
        .mapInArrow(
            partial(fetcher.download_batches, schema=to_arrow_schema(schema)), schema
        )
    )


def land_feeds(
    store: Store, manifest_df: DataFrame, fetcher: Fetcher | None = None
) -> DataFrame:
    """Download every feed once into the store's landing tables, and read the responses back."""
    store.replace(
        {
            FEED_MANIFEST: manifest_df,
            FEED_RESPONSES: fetch(manifest_df, fetcher or Fetcher()),
        }
    )
    return store.read(FEED_RESPONSES)
